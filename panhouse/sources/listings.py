"""Recursive file listings as DataFrames with `url`, `size` and `modified` columns."""

import io
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, unix_millis

from panhouse.schemas import BOOLEAN, LONG, TEXT, extend_schema, build_schema
from panhouse.sources import files
from panhouse.sources.scratch import materialize
from panhouse.sources.tables import create_empty_df

LISTING_SCHEMA = build_schema(url=TEXT, size=LONG, modified=LONG)
_ALL_FILES_SCHEMA = extend_schema(LISTING_SCHEMA, is_hidden=BOOLEAN)

# Prefixes of the staging directories where Spark writes uncommitted job output.
_STAGING_PREFIXES = ("_temporary", ".spark-staging-")
_FILES_PER_PAGE = 100_000
_SPLIT_BYTES = 32 << 20


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files Spark would read under `folder`, without opening them."""
    if files.find_first_data_entry(spark, folder) is None:
        return create_empty_df(spark, LISTING_SCHEMA)
    listing_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    return listing_df.select("path", "length", unix_millis("modificationTime")).toDF(
        *LISTING_SCHEMA.names
    )


def _walk(file_system, folder, suffix: str, is_hidden: bool = False) -> Iterator[tuple]:
    for status in file_system.listStatus(folder):
        path = status.getPath()
        name = path.getName()
        is_child_hidden = (
            is_hidden
            or name.startswith(".")
            or (name.startswith("_") and "=" not in name)
        )
        if not status.isDirectory():
            if name.endswith(suffix):
                url = path.toUri().toASCIIString()
                yield url, status.getLen(), status.getModificationTime(), is_child_hidden
        elif not name.startswith(_STAGING_PREFIXES):
            yield from _walk(file_system, path, suffix, is_child_hidden)


def _list_in_pages(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    entries = _walk(*files.resolve_hadoop_path(spark, folder), suffix)
    page_dfs = []
    while page := list(islice(entries, _FILES_PER_PAGE)):
        arrow_table = pa.table(
            list(map(list, zip(*page, strict=True))), _ALL_FILES_SCHEMA.names
        )
        page_df = spark.createDataFrame(arrow_table, _ALL_FILES_SCHEMA).coalesce(1)
        page_dfs.append(
            materialize(page_df) if len(page) == _FILES_PER_PAGE else page_df
        )
    return (
        reduce(DataFrame.union, page_dfs)
        if page_dfs
        else create_empty_df(spark, _ALL_FILES_SCHEMA)
    )


def _is_arrow_accessible(url: str) -> bool:
    try:
        file_system, path = FileSystem.from_uri(url.replace("s3a://", "s3://", 1))
        return file_system.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _expand_directories(
    entries_df: DataFrame, suffix: str, recursive: bool
) -> DataFrame:
    """Replace each directory entry (null `size`) with its contents, listed on the executors."""
    column_names = _ALL_FILES_SCHEMA.names
    staging_prefixes = _STAGING_PREFIXES
    page_size = _FILES_PER_PAGE
    schema = pa.schema(
        zip(
            column_names, [pa.string(), pa.int64(), pa.int64(), pa.bool_()], strict=True
        )
    )

    def walk(
        file_system: FileSystem, path: str, url: str, is_hidden: bool
    ) -> Iterator[tuple]:
        for info in file_system.get_file_info(FileSelector(path)):
            name = info.base_name
            is_child_hidden = (
                is_hidden
                or name.startswith(".")
                or (name.startswith("_") and "=" not in name)
            )
            child_url = url.removesuffix("/") + "/" + quote(name, safe="!$&'()*+,:;=@")
            if info.type != FileType.Directory:
                if info.is_file and name.endswith(suffix):
                    yield child_url, info.size, info.mtime_ns // 1_000_000, is_child_hidden
            elif name.startswith(staging_prefixes):
                continue
            elif recursive:
                yield from walk(file_system, info.path, child_url, is_child_hidden)
            else:
                yield child_url, None, None, is_child_hidden

    def expand_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if entry["size"] is not None:
                yield entry
                continue
            fs_and_path = FileSystem.from_uri(
                entry["url"].replace("s3a://", "s3://", 1)
            )
            for child in walk(*fs_and_path, entry["url"], entry["is_hidden"]):
                yield dict(zip(column_names, child, strict=True))

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = expand_entries(batches)
        while page := list(islice(entries, page_size)):
            yield pa.RecordBatch.from_pylist(page, schema)

    return entries_df.mapInArrow(expand_batches, _ALL_FILES_SCHEMA)


def list_all_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List all committed files ending in `suffix`; `is_hidden` flags those hidden from Spark.

    Spark's readers skip empty files and names starting with _ or a dot, so the executors walk the
    directories with Arrow. Storage that Arrow cannot access is listed on the driver, page by page.
    """
    if not files.exists(spark, folder):
        return create_empty_df(spark, _ALL_FILES_SCHEMA)
    url = files.resolve_hadoop_path(spark, folder)[1].toUri().toASCIIString()
    if not _is_arrow_accessible(url):
        return _list_in_pages(spark, folder, suffix)
    root_entry = pa.table([[url], [None], [None], [False]], _ALL_FILES_SCHEMA.names)
    entries_df = spark.createDataFrame(root_entry, _ALL_FILES_SCHEMA)
    # Daily directories are one or two levels deep, so repartition at both before the full walk.
    for _ in range(2):
        entries_df = _expand_directories(entries_df, suffix, recursive=False)
        entries_df = entries_df.repartition(spark.sparkContext.defaultParallelism)
    return materialize(_expand_directories(entries_df, suffix, recursive=True))


def read_hidden_lines(listing_df: DataFrame) -> DataFrame:
    """Read the lines (`value`) of files that Spark's readers skip, in splits, using Arrow.

    Each line carries its file's `url` and `size`, its `split_start`, and its `row` in that split.
    """
    split_bytes = _SPLIT_BYTES

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            file_system, path = FileSystem.from_uri(
                split["url"].replace("s3a://", "s3://", 1)
            )
            with io.BufferedReader(file_system.open_input_file(path)) as stream:
                position, rows = split["split_start"], []
                if position:
                    # A line belongs to the split in which it starts.
                    stream.seek(position - 1)
                    position += len(stream.readline()) - 1
                while position < split["split_start"] + split_bytes and (
                    line := stream.readline()
                ):
                    value = line.removesuffix(b"\n").decode(errors="replace")
                    rows.append(split | {"value": value, "row": len(rows)})
                    position += len(line)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    split_starts = explode(sequence(lit(0), col("size"), lit(split_bytes))).alias(
        "split_start"
    )
    splits_df = listing_df.select("url", "size", split_starts)
    repartitioned_df = splits_df.repartition(
        listing_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(
        read_splits, extend_schema(splits_df.schema, value=TEXT, row=LONG)
    )
