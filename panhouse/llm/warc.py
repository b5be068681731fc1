"""Web archives: writing pages, normalising whole-file gzip, and reading records by their offsets.

An archive compressed as a single gzip stream is not splittable, so one task must read all of it.
The normaliser decompresses it once, rewrites each record as a separate gzip member, and writes a
sidecar index of their offsets. This allows random access to records and parallel reads of a file.

Tasks open files directly through Arrow, so all directories must be accessible from every executor.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    unhex,
)

from panhouse.llm.batches import map_batches
from panhouse.llm.documents import BROADCAST_DOCUMENTS
from panhouse.llm.warc_records import (
    CHUNK_BYTES,
    RECORD_END,
    BrokenArchiveError,
    format_header_block,
    open_file,
    parse_fields,
    publishing,
    read_block,
    read_header,
)
from panhouse.sources import files
from panhouse.sources.scratch import materialize, materialize_with_metrics

ARCHIVE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 1
SPLIT_BYTES = 32 << 20

PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 31

_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "stated_digest": pa.string(),
        "stated_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def _qualify_path(spark: SparkSession, path: str) -> str:
    return files.resolve_hadoop_path(spark, path)[1].toString()


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`: for each duplicate page, the lowest page id with the same payload."""
    is_large = octet_length("payload") >= min_revisit_bytes
    pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    digests = materialize(pages.filter(is_large).select("page_id", "digest"))
    originals = materialize(
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits = (
        digests.join(originals, "digest").filter("page_id != original").drop("copies")
    )
    revisits, metrics = materialize_with_metrics(
        materialize(revisits).distinct(), pages=count("*")
    )
    if metrics.pages <= BROADCAST_DOCUMENTS:
        revisits = broadcast(revisits)
    # Including page_id in the join key avoids skew from heavily duplicated payloads.
    return pages.join(revisits, ["page_id", "digest"], "left")


def _serialise_record(page: dict, captured_at: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid4().urn}>" if page_id is None else f"<{PAGE_URN}{page_id}>"

    is_revisit = page["original"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = format_header_block("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return format_header_block("WARC/1.1", fields) + block + RECORD_END


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), 256):
            yield from batch.slice(offset, 256).to_pylist()


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each `page_id`, `url` and `html`, and return the `path` of each archive.

    Each archive is a single gzip stream of about `archive_bytes` uncompressed bytes. Payloads of at
    least `min_revisit_bytes` are deduplicated: the lowest page id gets the response record and the
    rest get revisit records. Use only the returned paths, as failed tasks may leave orphaned files.

    Null html becomes an empty payload, a null url becomes about:blank, and a page with a null id
    becomes a response with a random id. Duplicate rows produce duplicate records, and page size is
    unlimited. Other columns are ignored, and empty input produces no archives.
    """
    output_dir = _qualify_path(pages.sparkSession, output_dir)
    warc_date = f"{captured_at or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_serialise_record(page, warc_date) for page in _rows(batches))
        for first_record in records:
            path = files.join(output_dir, f"pages-{uuid.uuid4().hex}.warc.gz")
            size = 0
            compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
            with publishing(path) as output:
                for record in chain([first_record], records):
                    output.write(compressor.compress(record))
                    if (size := size + len(record)) >= archive_bytes:
                        break
                output.write(compressor.flush())
            yield pa.record_batch({"path": [path]})

    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = _mark_duplicate_payloads(
        pages.select("page_id", "url", payload), min_revisit_bytes
    )
    return materialize(map_batches(pages, write_partition, "path string"))


def _normalise_archive(
    source: str, output_dir: str, level: int, split_bytes: int
) -> list[dict]:
    """Rewrite and index one archive, and return metadata for splits of about `split_bytes`."""
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    # Hash the source path so the name is stable across retries and unique across directories.
    path = files.join(
        output_dir, f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:12]}.warc.gz"
    )
    index_path = f"{path}.idx"
    splits = []
    split_end = 0
    with (
        open_file(source) as compressed,
        io.BufferedReader(
            gzip.GzipFile(fileobj=compressed, mode="rb"), CHUNK_BYTES
        ) as stream,
        publishing(index_path) as index,
        publishing(path) as output,
    ):
        while header := read_header(stream):
            fields, offset = parse_fields(header), output.tell()
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            for chunk in chain([header], read_block(stream, fields), [RECORD_END]):
                output.write(compressor.compress(chunk))
            output.write(compressor.flush())
            if offset >= split_end:
                split_end = offset + split_bytes
                splits.append({"index_start": index.tell(), "records": 0})
            entry = {
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "offset": offset,
                "length": output.tell() - offset,
            }
            index.write(json.dumps(entry).encode() + b"\n")
            splits[-1] |= {
                "index_end": index.tell(),
                "records": splits[-1]["records"] + 1,
            }
    return [{"path": path, "index_path": index_path, **split} for split in splits]


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `path` of every .warc.gz file under `input_dir`."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.warc.gz"}
    return spark.read.load(input_dir, format="binaryFile", **options).select("path")


def normalise_archives(
    archives: DataFrame,
    output_dir: str,
    level: int = COMPRESSION_LEVEL,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Rewrite the archive at each `path` into `output_dir`, with one gzip member per record.

    Each new archive gets a sidecar index, NAME.idx, with one JSON line per record: its id, type
    and url, and its member's `offset` and `length`. Returns one row per split of the new archives:
    `path`, `index_path`, the split's byte range in the index, and its number of `records`.

    Records are streamed and copied byte for byte, so record and file sizes are unlimited. Reruns
    are idempotent. Null paths are skipped and repeated paths are deduplicated. An empty archive
    produces no splits, and a corrupt one fails the job with its path in the error message.
    """
    spark = archives.sparkSession
    output_dir = _qualify_path(spark, output_dir)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            try:
                splits = _normalise_archive(row["path"], output_dir, level, split_bytes)
            except (
                BrokenArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                raise BrokenArchiveError(f"{row['path']}: {error}") from error
            if splits:
                yield pa.RecordBatch.from_pylist(splits)

    paths, metrics = materialize_with_metrics(
        archives.select("path").dropna().distinct(), files=count("*")
    )
    # Rows are small but each represents a whole file, so use as many partitions as files.
    schema = (
        "path string, index_path string, index_start long, records long, index_end long"
    )
    return materialize(
        map_batches(
            paths.repartition(max(metrics.files, 1)), normalise_partition, schema
        )
    )


def _parse_record(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    fields = parse_fields(read_header(stream))
    payload = b"".join(read_block(stream, fields))
    content_length = ""
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = payload.partition(b"\r\n\r\n")
        content_length = parse_fields(header).get("content-length", "")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "stated_digest": fields.get("warc-payload-digest"),
        "stated_bytes": (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        ),
        "payload": payload,
    }


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in _rows(batches):
        with open_file(split["index_path"]) as index:
            lines = index.read_at(
                split["index_end"] - split["index_start"], split["index_start"]
            )
        members = map(
            itemgetter("offset", "length"), map(json.loads, lines.splitlines())
        )
        with open_file(split["path"]) as archive:
            for _, chunk_members in groupby(
                members, lambda member: member[0] // CHUNK_BYTES
            ):
                offsets, lengths = zip(*chunk_members, strict=True)
                compressed = io.BytesIO(archive.read_at(sum(lengths), offsets[0]))
                records = [_parse_record(compressed.read(length)) for length in lengths]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(splits: DataFrame) -> DataFrame:
    """Return one row per record in the splits, using the index to locate each gzip member.

    `payload` is the record content after any HTTP header, so it is empty for a revisit.
    `stated_digest` and `stated_bytes` come from the headers and describe the full payload.
    """
    schema = (
        "record_type string, record_id string, refers_to string, url string, "
        "stated_digest string, stated_bytes long, payload binary"
    )
    return map_batches(splits.repartition(max(splits.count(), 1)), _read_splits, schema)
