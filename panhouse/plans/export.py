"""Export: write the curated table as one set of CSV files per day."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from panhouse.functions.clock import DateBound, Days, in_date_range, matches_date_filter
from panhouse.functions.names import EXPORT_FOLDER, daily_object_key
from panhouse.schemas import CURATED
from panhouse.sources import files
from panhouse.sources.daily_csv import read_numbered_rows, write_daily_csv
from panhouse.sources.dataset import read_table, get_table_path
from panhouse.sources.scratch import make_scratch_path
from panhouse.sources.tables import Source, read_source


@dataclass(frozen=True)
class ExportReport:
    """Counts of logical files (one per day) and rows exported by a run."""

    files: int = 0
    rows: int = 0


def export_days(
    spark: SparkSession,
    curated: Source,
    store: str,
    start: DateBound = None,
    end: DateBound = None,
    folder: str = EXPORT_FOLDER,
    days: Days = None,
) -> ExportReport:
    """Overwrite the exports under `folder` for the given date range or list of days only."""
    df = read_source(spark, curated, CURATED, "curated")
    df = df.filter(matches_date_filter("data", start, end, days))
    if df.isEmpty():
        return ExportReport()
    return ExportReport(*write_daily_csv(df, files.join(store, folder)))


def read_export(
    spark: SparkSession, store: str, folder: str = EXPORT_FOLDER
) -> DataFrame:
    """Read a store's daily files, adding each day's file name and row numbers."""
    return read_numbered_rows(spark, files.join(store, folder))


def build_manifest(
    curated: DataFrame,
    start: DateBound = None,
    end: DateBound = None,
    folder: str = EXPORT_FOLDER,
) -> DataFrame:
    """List an export's logical files in date order, with row counts and overall totals."""
    daily_counts = (
        curated.filter(in_date_range("data", start, end)).groupBy("data").count()
    )
    # Unpartitioned windows are safe here because there is only one row per day.
    date_window = Window.orderBy("data")
    total_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_counts.select(
        "data",
        daily_object_key(lit(folder), "data").alias("object_name"),
        col("count").alias("linhas"),
        count("*").over(date_window).alias("file_no"),
        count("*").over(total_window).alias("total_files"),
        F.sum("count").over(total_window).alias("total_rows"),
    )


def daily_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dataset's curated table to a scratch store and return the exported rows."""
    store = make_scratch_path(spark, "export")
    export_days(spark, get_table_path(data_dir, "pan_curated"), store)
    return read_export(spark, store)


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file manifest for a full export of the curated table."""
    return build_manifest(read_table(spark, data_dir, "pan_curated"))
