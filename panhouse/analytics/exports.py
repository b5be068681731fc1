"""Pre-ingestion checks on the export store: object inventory and header schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_if,
    lit,
    size,
    sort_array,
    when,
)

from panhouse.functions.names import (
    LANDING_PREFIX,
    base_name,
    gold_name,
    is_landed,
    landing_decision,
    silver_name,
)
from panhouse.operators.silver import parse_object_headers
from panhouse.schemas import CURATED
from panhouse.sources.dataset import read_table


def build_inventory(lines: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """List each object's landing decision, lake file names and count of objects sharing them."""
    should_land = is_landed("object_key", prefix)
    objects = (
        lines.groupBy("object_key")
        .agg(count_if(col("line_no") > 0).alias("line_count"))
        .withColumn("file_name", base_name("object_key"))
        .withColumn("silver_name", when(should_land, silver_name("file_name")))
    )
    name_counts = objects.groupBy("silver_name").agg(count("*").alias("same_name"))
    return objects.join(name_counts, "silver_name", "left").select(
        "object_key",
        "file_name",
        "line_count",
        landing_decision("object_key", prefix).alias("decision"),
        "silver_name",
        gold_name("silver_name").alias("gold_name"),
        "same_name",
    )


def detect_header_drift(lines: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Compare the header of each object eligible for landing with the curated schema."""
    actual = col("names")
    required = lit(CURATED.names)

    def format_difference(columns: Column, exclude: Column) -> Column:
        return array_join(sort_array(array_except(columns, exclude)), ",")

    return parse_object_headers(lines.filter(is_landed("object_key", prefix))).select(
        "object_key",
        size(actual).alias("column_count"),
        format_difference(required, exclude=actual).alias("missing_columns"),
        format_difference(actual, exclude=required).alias("extra_columns"),
        (size(array_except(required, actual)) == 0).alias("passes"),
        (actual == required).alias("in_order"),
        "date_column",
    )


def export_object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object in the export store with its landing decision and name collisions.

    Use this to find out why a file is missing from the lake, or why several map to the same name.
    """
    return build_inventory(read_table(spark, data_dir, "export_lines"))


def header_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each exported file's header against the curated schema.

    Silver reads missing columns as nulls, so schema drift would otherwise go unnoticed.
    """
    return detect_header_drift(read_table(spark, data_dir, "export_lines"))
