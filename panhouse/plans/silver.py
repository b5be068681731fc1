"""Silver: parse bronze lines into typed readings, partitioned by vessel and file date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from panhouse.functions.clock import (
    DateBound,
    Days,
    distinct_days,
    matches_date_filter,
    is_in_days,
)
from panhouse.operators.lookups import KEY_ROWS
from panhouse.operators.silver import (
    accepted_readings,
    parse_object_headers,
    parse_lines,
    rejected_lines,
    compact_parsed_lines,
)
from panhouse.plans.bad_files import report_bad_files
from panhouse.plans.bronze import bronze_lines, read_bronze
from panhouse.schemas import SILVER, SILVER_REJECTS
from panhouse.sources import layers
from panhouse.sources.dataset import read_table
from panhouse.sources.layers import Locations
from panhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    make_scratch_path,
    scratch_scope,
)
from panhouse.sources.tables import Source, Table


@dataclass(frozen=True)
class SilverReport:
    """Counts of readings written, lines quarantined and files without a date column."""

    rows: int = 0
    rejects: int = 0
    files_without_date_column: int = 0


def load_silver(
    spark: SparkSession,
    bronze: Source,
    silver_path: str,
    quarantine_path: str,
    start: DateBound = None,
    end: DateBound = None,
    strict: bool = False,
    days: Days = None,
) -> SilverReport:
    """Replace the silver rows and rejects of each bronze file, optionally filtered by file date.

    A file without a date column is logged as an error and its lines are quarantined, so that one
    bad file does not block the pipeline. With `strict` it fails the run before anything is written.
    """
    silver_table = Table(spark, silver_path, layers.SILVER)
    quarantine_table = Table(spark, quarantine_path, layers.LINE_QUARANTINE)
    with scratch_scope(spark):
        lines_df = read_bronze(
            spark, bronze, matches_date_filter("file_date", start, end, days)
        )
        key_without_date_column = when(isnull("date_column"), col("object_key"))
        headers_df, header_metrics = materialize_with_metrics(
            parse_object_headers(lines_df),
            days=distinct_days("file_date"),
            lines=F.sum(KEY_ROWS),
            dateless=count(key_without_date_column),
            example=F.min(key_without_date_column),
        )
        if not header_metrics.days:
            return SilverReport()
        report_bad_files(
            header_metrics.dateless,
            "have no date column",
            header_metrics.example,
            strict,
        )
        parsed_df, parse_metrics = materialize_with_metrics(
            compact_parsed_lines(
                parse_lines(lines_df, headers_df, header_metrics.lines)
            ),
            rejects=count("reason"),
        )
        date_filter = is_in_days("file_date", header_metrics.days)
        row_count = silver_table.replace(
            accepted_readings(parsed_df), headers_df.select("source_file"), date_filter
        )
        if parse_metrics.rejects or quarantine_table.has_data():
            quarantine_table.replace(
                rejected_lines(parsed_df), headers_df.select("object_key"), date_filter
            )
    return SilverReport(row_count, parse_metrics.rejects, header_metrics.dateless)


def silver_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new silver layer from the export store in `data_dir` and return its readings."""
    locations = Locations.under(make_scratch_path(spark, "silver"))
    bronze_df = bronze_lines(read_table(spark, data_dir, "export_lines"))
    load_silver(spark, bronze_df, locations.silver, locations.line_quarantine)
    return Table(spark, locations.silver, layers.SILVER).read().select(*SILVER.names)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export store's lines that fail validation, and return them."""
    lines_df = bronze_lines(read_table(spark, data_dir, "export_lines"))
    quarantine_table = Table(
        spark, make_scratch_path(spark, "quarantine"), layers.LINE_QUARANTINE
    )
    quarantine_table.append(
        rejected_lines(
            parse_lines(lines_df, materialize(parse_object_headers(lines_df)))
        )
    )
    return quarantine_table.read().select(*SILVER_REJECTS.names)
