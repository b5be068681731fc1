"""The daily CSV export: one directory per day with sorted, semicolon-delimited UTF-8 files."""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    size,
)

from panhouse.functions.clock import without_zero_fraction
from panhouse.functions.names import base_name
from panhouse.schemas import CURATED, LONG, TEXT, extend_schema
from panhouse.sources import files
from panhouse.sources.objects import (
    DAY_PARTITION_COLUMN,
    build_part_order_window,
    object_key,
)
from panhouse.sources.tables import PARTITIONED_WRITE_OPTIONS, create_empty_df

ROW_ORDER = ("fluxo", "cozedor", "hora", "id_raw")
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_daily_csv(curated_df: DataFrame, export_dir: str) -> tuple[int, int]:
    """Overwrite the partition of each day in `curated_df` and return the day and row counts.

    Rows are range-partitioned, so a large day is written by many tasks and reading its part files
    in name order preserves the sort order. Each file has at most `ROWS_PER_FILE` rows.
    """
    observation = Observation()
    sorted_df = (
        curated_df.withColumn(DAY_PARTITION_COLUMN, col("data"))
        .repartitionByRange(DAY_PARTITION_COLUMN, *ROW_ORDER)
        .observe(
            observation,
            size(collect_set("data")).alias("days"),
            count("*").alias("rows"),
        )
        .sortWithinPartitions(DAY_PARTITION_COLUMN, *ROW_ORDER)
        .withColumn("hora", without_zero_fraction("hora"))
    )
    writer = sorted_df.write.mode("overwrite").options(
        **PARTITIONED_WRITE_OPTIONS, **_CSV_OPTIONS
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.partitionBy(DAY_PARTITION_COLUMN).csv(export_dir, lineSep="\r\n")
    return observation.get["days"], observation.get["rows"]


def read_daily_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported rows, failing on any malformed record."""
    if files.find_first_data_entry(spark, export_dir) is None:
        return create_empty_df(spark, CURATED)
    reader = spark.read.schema(CURATED).options(**_CSV_OPTIONS)
    return reader.csv(
        export_dir, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )


def read_numbered_rows(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the export, adding each day's logical `file_name` and a `row_no` within that day."""
    if files.find_first_data_entry(spark, export_dir) is None:
        return create_empty_df(
            spark, extend_schema(CURATED, file_name=TEXT, row_no=LONG)
        )
    df = read_daily_csv(spark, export_dir).withColumn("url", col("_metadata.file_path"))
    offsets_df = (
        df.groupBy("url")
        .count()
        .withColumn("object_key", object_key(spark, export_dir, col("url")))
        .withColumn(
            "offset", F.sum("count").over(build_part_order_window()) - col("count")
        )
    )
    # Each file is bounded in size and read by a single task, so the IDs follow its row order.
    row_no_in_file = row_number().over(Window.partitionBy("url").orderBy("met"))
    return (
        df.withColumn("met", monotonically_increasing_id())
        .withColumn("place", row_no_in_file)
        .join(offsets_df, "url")
        .withColumns(
            {"file_name": base_name("object_key"), "row_no": expr("offset + place")}
        )
        .select(*CURATED.names, "file_name", "row_no")
    )
