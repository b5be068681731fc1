"""Bronze: ingest exported CSV objects into the lake, one row per line.

The table is partitioned by the date in each file name. Unlike plain file copies, it has no limit
on file count or size, and objects with the same name are distinguished by object key.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, zeroifnull

from panhouse.functions.clock import (
    DateBound,
    Days,
    distinct_days,
    matches_date_filter,
    is_in_days,
)
from panhouse.functions.names import LANDING_PREFIX, base_name, date_in_name, is_landed
from panhouse.schemas import BRONZE, OBJECT_LINES, conform_to_schema
from panhouse.sources import files, layers
from panhouse.sources.dataset import read_table
from panhouse.sources.objects import ObjectBatch, open_objects
from panhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    make_scratch_path,
    scratch_scope,
)
from panhouse.sources.tables import Source, Table, read_source


@dataclass(frozen=True)
class BronzeReport:
    """Counts of objects and lines (including headers) ingested by a run."""

    objects: int = 0
    lines: int = 0


def bronze_lines(lines: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Return the lines of objects eligible for ingestion, with their file name and date.

    An empty object keeps its placeholder row (`line_no` 0) so that the silver load can detect it.
    """
    return lines.filter(is_landed("object_key", prefix)).select(
        "object_key",
        "line_no",
        base_name("object_key").alias("file_name"),
        date_in_name(base_name("object_key")).alias("file_date"),
        coalesce("line_text", lit("")).alias("line_text"),
    )


def read_bronze(spark: SparkSession, bronze: Source, date_filter: Column) -> DataFrame:
    """Read the bronze lines whose `file_date` matches `date_filter`.

    Also supports a folder of plain CSV files, which is how other tools store bronze.
    """
    entry = (
        None
        if isinstance(bronze, DataFrame)
        else files.find_first_data_entry(spark, bronze)
    )
    if entry and not layers.BRONZE.has_folder(entry):
        with open_objects(spark, bronze, "", date_filter) as objects:
            return materialize(bronze_lines(objects.lines, prefix=""))
    return read_source(spark, bronze, BRONZE, "bronze").filter(date_filter)


def _list_table_objects(
    store: DataFrame, prefix: str, date_filter: Column
) -> ObjectBatch:
    lines = bronze_lines(
        conform_to_schema(store, OBJECT_LINES, "object line"), prefix
    ).filter(date_filter)
    line_counts, metrics = materialize_with_metrics(
        lines.groupBy("object_key").agg(count_if(col("line_no") > 0).alias("lines")),
        objects=count("*"),
        lines=zeroifnull(F.sum("lines")),
        days=distinct_days(date_in_name(base_name("object_key"))),
    )
    return ObjectBatch(
        lines,
        line_counts.select("object_key"),
        metrics.objects,
        metrics.lines,
        metrics.days,
    )


def land_objects(
    spark: SparkSession,
    store: str | DataFrame,
    bronze_path: str,
    prefix: str = LANDING_PREFIX,
    start: DateBound = None,
    end: DateBound = None,
    days: Days = None,
) -> BronzeReport:
    """Upsert the CSV objects under `prefix` into bronze by object key.

    `store` is a folder of files or a DataFrame of their lines. Empty files and files whose names
    start with an underscore or a dot are included. A date range or list of days filters on the
    date in the file name.
    """
    date_filter = matches_date_filter("file_date", start, end, days)
    bronze = Table(spark, bronze_path, layers.BRONZE)

    def upsert_objects(objects: ObjectBatch) -> BronzeReport:
        if objects.count:
            lines = bronze_lines(objects.lines, prefix)
            bronze.upsert(lines, objects.keys, is_in_days("file_date", objects.days))
        return BronzeReport(objects.count, objects.line_count)

    with scratch_scope(spark):
        if isinstance(store, DataFrame):
            return upsert_objects(_list_table_objects(store, prefix, date_filter))
        with open_objects(spark, store, prefix, date_filter) as objects:
            return upsert_objects(objects)


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dataset's export store into a scratch bronze table and return its lines."""
    bronze = Table(spark, make_scratch_path(spark, "bronze"), layers.BRONZE)
    land_objects(spark, read_table(spark, data_dir, "export_lines"), bronze.path)
    return bronze.read().filter(col("line_no") > 0)
