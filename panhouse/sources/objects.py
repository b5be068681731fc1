"""Read CSV objects from an object store as numbered lines: (object_key, line_no, line_text).

Files are read in parallel splits. A line number is the line's position in its split plus the line
count of the preceding splits, so no file has to be read by a single task.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
    zeroifnull,
)

from panhouse.functions.clock import distinct_days
from panhouse.functions.names import (
    ISO_DATE,
    base_name,
    daily_object_key,
    date_in_name,
    is_landed,
)
from panhouse.operators.sequences import with_running_aggregates, total
from panhouse.schemas import OBJECT_LINES
from panhouse.session import session_setting
from panhouse.sources import files
from panhouse.sources.listings import list_all_files, read_hidden_lines
from panhouse.sources.scratch import materialize, materialize_with_metrics
from panhouse.sources.tables import create_empty_df

# The daily export is partitioned by this column. The part files of a partition form one logical
# object, whose key stays the same when the day is re-exported.
DAY_PARTITION_COLUMN = "dt"
_DAILY_PART_FILE_PATTERN = (
    rf"\A(.*/|){DAY_PARTITION_COLUMN}=({ISO_DATE})/part-[^/]*\.csv\z"
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_SPLIT_KEYS = ["url", "split_start"]
# monotonically_increasing_id() stores the row index within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class ObjectBatch:
    """A batch of objects: their lines and keys, object and line counts, and file name dates."""

    lines: DataFrame
    keys: DataFrame
    count: int = 0
    line_count: int = 0
    days: tuple[date | None, ...] = ()


def object_key(spark: SparkSession, root: str, url: Column) -> Column:
    """Return the object key of a file under `root`. A day's part files share one key."""
    root_path = files.resolve_hadoop_path(spark, root)[1].toUri().getPath().rstrip("/")
    encoded_path = regexp_replace(url, r"\A[^/]*:(?://[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    key = substr(path, lit(len(root_path) + 2))
    folder, day = (
        regexp_extract(key, _DAILY_PART_FILE_PATTERN, group) for group in (1, 2)
    )
    return when(day != "", daily_object_key(folder, day)).otherwise(key)


def build_part_order_window(*extra_order_cols: str) -> WindowSpec:
    """Order each object's files, by URL length first since part numbers can exceed their padding."""
    return Window.partitionBy("object_key").orderBy(
        length("url"), "url", *extra_order_cols
    )


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the files of all .csv objects whose key (path relative to `root`) starts with `prefix`."""
    return (
        list_all_files(spark, files.join(root, prefix.rpartition("/")[0]), ".csv")
        .withColumn("object_key", object_key(spark, root, col("url")))
        .withColumn("file_date", date_in_name(base_name("object_key")))
        .filter(is_landed("object_key", prefix))
    )


def _scan_lines(spark: SparkSession, folder: str, days: list[date | None]) -> DataFrame:
    """Read the lines of files visible to Spark's reader, pruning files outside `days`."""
    text_df = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    url = col("_metadata.file_path")
    if None not in days:
        path_dates = regexp_extract_all(url, lit(f"(?=({ISO_DATE}))"))
        text_df = text_df.filter(arrays_overlap(path_dates, lit(list(map(str, days)))))
    return text_df.select(
        "value",
        url.alias("url"),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_block_start").alias("split_start"),
        (monotonically_increasing_id() % _ROWS_PER_TASK).alias("row"),
    )


def _has_odd_quotes(line: Column) -> Column:
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge export records split by a quoted newline. Quotes in the export are always balanced."""
    partition_cols = ["object_key"]
    order_cols = ["line_no"]
    toggles_quote = (col("is_export") & _has_odd_quotes(col("line_text"))).cast("int")
    quote_state_df = materialize(
        with_running_aggregates(
            materialize(lines_df),
            partition_cols,
            order_cols,
            {"toggles": total(toggles_quote)},
        )
    )
    starts_record = (col("toggles") % 2 == 0).cast("int")
    record_lines = sort_array(collect_list(struct("line_no", "line_text")))
    return (
        with_running_aggregates(
            quote_state_df,
            partition_cols,
            order_cols,
            {"records": total(starts_record)},
        )
        .groupBy("object_key", (col("records") + starts_record).alias("record_no"))
        .agg(array_join(record_lines["line_text"], "\n"))
        .toDF(*OBJECT_LINES.names)
    )


def _summarize_splits(
    scanned_df: DataFrame, root: str, keys_df: DataFrame
) -> DataFrame:
    """Compute line counts and offsets per split for `keys_df`; an empty object gets a null row.

    `skipped` counts the header repeated in later part files. Keys are matched with a window, since
    with a join Spark would push their filter down and compute the object key for every line.
    """
    split_window = build_part_order_window("split_start")
    value = col("value")
    object_window = Window.partitionBy("object_key")
    is_listed = bool_or(isnull("url")).over(object_window)
    is_empty = F.count("url").over(object_window) == 0
    has_repeated_header = (col("split_start") == 0) & (col("split_no") > 1)
    unread_bytes = col("size") - F.sum("bytes_read").over(
        Window.partitionBy("object_key", "url")
    )
    return (
        scanned_df.groupBy(*_SPLIT_KEYS, "size")
        .agg(
            F.min("row").alias("first_row"),
            F.count("*").alias("rows"),
            F.sum(octet_length(value) + 1).alias("bytes_read"),
            count_if(_has_odd_quotes(value)).alias("open_quotes"),
        )
        .withColumn("object_key", object_key(scanned_df.sparkSession, root, col("url")))
        .unionByName(keys_df, allowMissingColumns=True)
        .withColumn("is_kept", is_listed & (isnotnull("url") | is_empty))
        .filter("is_kept")
        .withColumn("is_export", col("url").rlike(_DAILY_PART_FILE_PATTERN))
        .withColumn("split_no", row_number().over(split_window))
        .withColumn("skipped", has_repeated_header.cast("int"))
        .withColumn("through", F.sum(col("rows") - col("skipped")).over(split_window))
        # Spark strips the byte-order mark (BOM), so detect it from the byte count: three bytes are
        # missing, or two if the file has no trailing newline.
        .withColumn("had_mark", unread_bytes >= 2)
        .drop("size", "is_kept")
    )


def _assign_line_numbers(scanned_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    value = col("value")
    line_no_in_split = col("row") - col("first_row") + 1
    line_no = col("through") - col("rows") + line_no_in_split
    content = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(
        value
    )
    content_with_bom = when(
        (line_no == 1) & col("had_mark"), concat(lit(_BYTE_ORDER_MARK), content)
    )
    return (
        scanned_df.join(splits_df, _SPLIT_KEYS)
        .filter(line_no_in_split > col("skipped"))
        .withColumns(
            {"line_no": line_no, "line_text": content_with_bom.otherwise(content)}
        )
        .select(*OBJECT_LINES.names, "is_export")
    )


@contextmanager
def open_objects(
    spark: SparkSession, root: str, prefix: str, wanted: Column
) -> Iterator[ObjectBatch]:
    """Yield the objects from `list_objects` that match `wanted`. Read them inside the context.

    Only line terminators are stripped, and an empty object yields one row with `line_no` 0. One
    scan counts the lines per split and later scans number them, so the context pins the file split
    boundaries even if the number of executors changes.
    """
    listing_df = list_objects(spark, root, prefix).withColumn(
        "wanted", wanted.eqNullSafe(True)
    )
    file_groups = (
        listing_df.groupBy("wanted", "is_hidden")
        .agg(distinct_days("file_date"))
        .collect()
    )
    days = [
        day
        for is_wanted, _, group_days in file_groups
        if is_wanted
        for day in group_days
    ]
    if not days:
        empty_df = create_empty_df(spark, OBJECT_LINES)
        yield ObjectBatch(empty_df, empty_df.select("object_key"))
        return

    listing_df = listing_df.filter("wanted")
    folder = files.join(root, prefix.rpartition("/")[0])
    scanned_df = _scan_lines(
        spark, folder, [None] if all(group.wanted for group in file_groups) else days
    )
    if any(group.wanted and group.is_hidden for group in file_groups):
        scanned_df = scanned_df.unionByName(
            read_hidden_lines(listing_df.filter("is_hidden"))
        )
    min_partitions = spark.sparkContext.defaultParallelism
    with session_setting(spark, "spark.sql.files.minPartitionNum", min_partitions):
        splits_df, metrics = materialize_with_metrics(
            _summarize_splits(
                scanned_df, root, listing_df.select("object_key").distinct()
            ),
            objects=count_if(zeroifnull("split_no") <= 1),
            empty=count_if(isnull("url")),
            lines=zeroifnull(F.sum(col("rows") - col("skipped"))),
            cut_records=count_if(col("is_export") & (col("open_quotes") > 0)),
        )
        lines_df = _assign_line_numbers(scanned_df, splits_df)
        lines_df = (
            _merge_multiline_records(lines_df)
            if metrics.cut_records
            else lines_df.drop("is_export")
        )
        if metrics.empty:
            empty_objects_df = splits_df.filter(isnull("url")).select(
                "object_key", lit(0).alias("line_no")
            )
            lines_df = lines_df.unionByName(empty_objects_df, allowMissingColumns=True)
        yield ObjectBatch(
            lines_df,
            splits_df.select("object_key"),
            metrics.objects,
            metrics.lines,
            tuple(days),
        )
