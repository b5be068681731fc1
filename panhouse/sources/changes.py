"""Detect changes to a job's input since its last run, using only persisted state.

Input versions are derived from the input files. A job checkpoints the processed versions after
writing its data, so a failure in between causes reprocessing but never skips data. Changes are
detected regardless of which writer made them or how old the affected days are.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, regexp_extract, xxhash64

from panhouse.functions.names import ISO_DATE
from panhouse.sources import files
from panhouse.sources.bookmarks import Bookmark
from panhouse.sources.listings import LISTING_SCHEMA, list_data_files
from panhouse.sources.tables import Table

Versions = dict[date | None, str]


def compute_daily_versions(df: DataFrame, day_expr: Column) -> Versions:
    """Compute a fingerprint of each day's rows. Only one row per day is collected to the driver."""
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    versions_df = df.groupBy(day_expr).agg(concat_ws(":", count("*"), checksum))
    return dict(versions_df.collect())


def get_table_versions(table: Table, day_column: str) -> Versions:
    """Return each day's version from its file listing, or from its rows if not date-partitioned."""
    entry = files.find_first_data_entry(table.spark, table.path)
    if entry and not table.layout.has_folder(entry):
        return compute_daily_versions(
            table.read().select(*table.layout.schema.names), col(day_column)
        )
    partition_date = regexp_extract(
        "url", f"/{day_column}=({ISO_DATE})/[^/]*$", 1
    ).try_cast("date")
    return compute_daily_versions(
        list_data_files(table.spark, table.path), partition_date
    )


@contextmanager
def changed_days(
    spark: SparkSession, target: str, versions: Versions
) -> Iterator[list[date | None]]:
    """Yield the days whose version is not yet loaded into `target`; checkpoint them on success."""
    bookmark = Bookmark(
        spark, files.join(target, "_control", "versions.json"), {"days": dict}
    )
    processed_versions = (bookmark.load() or {"days": {}})["days"]
    days = sorted(
        (day for day in versions if versions[day] != processed_versions.get(str(day))),
        key=str,
    )
    yield days
    if days:
        bookmark.save(
            days=processed_versions | {str(day): versions[day] for day in days}
        )


@contextmanager
def oldest_new_file(folder: str, target: Table) -> Iterator[int | None]:
    """Yield the modification time (epoch ms) of the oldest file not yet loaded into `target`.

    Yields None if there are no new files. The new files are checkpointed on successful exit.
    """
    spark = target.spark
    checkpoint_path = target.control_file("files")
    new_files_df = list_data_files(spark, folder)
    if files.find_first_data_entry(spark, checkpoint_path):
        new_files_df = new_files_df.join(
            spark.read.schema(LISTING_SCHEMA).parquet(checkpoint_path),
            LISTING_SCHEMA.names,
            "anti",
        )
    min_modified_ms = new_files_df.agg(F.min("modified")).first()[0]
    yield min_modified_ms
    if min_modified_ms is not None:
        new_files_df.write.mode("append").parquet(checkpoint_path)
