"""Curation: incrementally append new raw readings to the curated table in id order.

The bookmark stores `last_id`, the high-water mark of processed raw ids, and `id_offset`. A row's
surrogate key is its raw id plus that offset, which avoids collisions with the ids in a pre-existing
table and gives a replayed row the same id.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from panhouse.functions.clock import Days, matches_date_filter
from panhouse.functions.plant import SHIFTS, ShiftTable
from panhouse.operators.curation import (
    BATCH_SIZE,
    curate,
    high_mark,
    filter_loadable,
    get_next_batch,
    plan_batches,
)
from panhouse.schemas import (
    CURATED,
    RAW,
    SHIFT_GROUP_KEYS,
    conform_to_schema,
    require_columns,
)
from panhouse.sources import layers
from panhouse.sources.bookmarks import Bookmark
from panhouse.sources.database import Database
from panhouse.sources.dataset import read_table, get_table_path
from panhouse.sources.scratch import materialize, make_scratch_path
from panhouse.sources.tables import Source, Table, read_source


@dataclass(frozen=True)
class CurationReport:
    """Running totals for a curation run, with its initial and current high-water marks."""

    mark_before: int
    mark_after: int
    batches: int = 0
    rows_inserted: int = 0

    def after_batch(self, last_id: int, row_count: int) -> Self:
        """Return a copy updated for a batch that inserted `row_count` rows up to `last_id`."""
        row_count += self.rows_inserted
        return replace(
            self, mark_after=last_id, batches=self.batches + 1, rows_inserted=row_count
        )


@dataclass(frozen=True)
class RepairReport:
    """The raw ids inserted by a repair, and the shift groups whose KPIs are now stale."""

    rows_inserted: int
    repaired_ids: DataFrame
    stale_groups: DataFrame


@dataclass(frozen=True)
class CurationTarget:
    """A validated curated table and its bookmark state at the time it was opened."""

    table: Table
    bookmark: Bookmark
    last_id: int
    id_offset: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load the state from the bookmark, falling back to the table's maximum ids."""
        table = Table(spark, path, layers.CURATED)
        existing = table.read()
        fields = {"last_id": int, "id_offset": int}
        bookmark = Bookmark(spark, table.control_file("bookmark.json"), fields)
        if state := bookmark.load():
            return cls(table, bookmark, **state)
        last_id, max_id = existing.agg(
            *(zeroifnull(F.max(c)) for c in ("id_raw", "id"))
        ).first()
        return cls(table, bookmark, last_id, id_offset=max_id - min(last_id, 0))

    def append(
        self, curated: DataFrame, min_id: int, max_id: int, days: Days = None
    ) -> int:
        """Append rows with raw ids from `min_id` to `max_id`, skipping those already stored.

        If `days` is given, only those days are checked for duplicates.
        """
        # Save the bookmark first: after a partial write, the max ids are not a safe high-water mark.
        if self.bookmark.load() is None:
            self.save_progress(self.last_id)
        df = curated.withColumn("id", col("id_raw") + self.id_offset)
        dedup_filter = col("id_raw").between(min_id, max_id) & matches_date_filter(
            "data", None, None, days
        )
        return self.table.append_unseen(df, "id_raw", dedup_filter)

    def save_progress(self, last_id: int) -> None:
        """Record that all raw rows up to `last_id` have been processed."""
        self.bookmark.save(last_id=last_id, id_offset=self.id_offset)


def load_curated(
    spark: SparkSession,
    raw: Source,
    curated_path: str,
    batch_size: int | None = BATCH_SIZE,
    max_batches: int | None = None,
    shifts: ShiftTable = SHIFTS,
    on_stored: Callable[[CurationReport], None] | None = None,
) -> CurationReport:
    """Load the raw rows above the bookmark into the curated table in batches.

    A `batch_size` of None loads everything in one job, which suits a backfill. `on_stored` is
    called after each batch is written and before the bookmark advances. If the run fails at that
    point, the next run replays the batch and skips the rows already written.
    """
    readings = read_source(spark, raw, RAW, "raw")
    target = CurationTarget.open(spark, curated_path)
    report = CurationReport(mark_before=target.last_id, mark_after=target.last_id)
    for batch in plan_batches(readings, target.last_id, batch_size, max_batches):
        id_range = report.mark_after + 1, batch.last_id
        batch_df = curate(readings.filter(col("id").between(*id_range)), shifts)
        report = report.after_batch(
            batch.last_id, target.append(batch_df, *id_range, batch.days)
        )
        if on_stored:
            on_stored(report)
        target.save_progress(batch.last_id)
    return report


def load_database_curated(
    database: Database,
    raw_table: str,
    curated_table: str,
    batch_size: int | None = BATCH_SIZE,
    max_batches: int | None = None,
    shifts: ShiftTable = SHIFTS,
) -> CurationReport:
    """Run the incremental curation load between two tables of a relational database.

    Each batch is one transaction, so the table's maximum raw id is a safe high-water mark.
    """
    require_columns(database.read(curated_table), CURATED.names, curated_table)
    last_id, max_id = (
        database.extent(curated_table, name)[1] or 0 for name in ("id_raw", "id")
    )
    surrogate_key = col("id_raw") + (max_id - last_id)
    report = CurationReport(mark_before=last_id, mark_after=last_id)

    def read_pending() -> DataFrame:
        raw_df = database.read_in_ranges(raw_table, "id", above=report.mark_after)
        return conform_to_schema(raw_df, RAW, raw_table)

    for batch in plan_batches(read_pending(), last_id, batch_size, max_batches):
        batch_df = curate(read_pending().filter(col("id") <= batch.last_id), shifts)
        rows_inserted = database.insert(
            batch_df.withColumn("id", surrogate_key), curated_table
        )
        report = report.after_batch(batch.last_id, rows_inserted)
    return report


def repair_gaps(
    spark: SparkSession, raw: Source, curated_path: str, shifts: ShiftTable = SHIFTS
) -> RepairReport:
    """Backfill missing raw rows at or below the bookmark, such as those committed out of order.

    Only ids are compared, to minimize shuffled data. The bookmark does not advance, so the KPI
    load will not pick up these rows: pass the stale groups to `refresh_shift_kpis`.
    """
    readings = filter_loadable(read_source(spark, raw, RAW, "raw"))
    target = CurationTarget.open(spark, curated_path)
    expected = curate(readings.filter(col("id") <= target.last_id), shifts)
    missing_ids = materialize(
        expected.select("id_raw").join(target.table.read(), "id_raw", "anti")
    )
    missing = materialize(
        expected.join(missing_ids, "id_raw", "semi").select(*expected.columns)
    )
    rows_inserted = target.append(missing, 1, target.last_id)
    return RepairReport(
        rows_inserted, missing_ids, missing.select(*SHIFT_GROUP_KEYS).distinct()
    )


def import_curated(spark: SparkSession, curated: Source, curated_path: str) -> Table:
    """Initialize a curated table from externally curated rows, preserving their ids."""
    table = Table(spark, curated_path, layers.CURATED)
    if table.has_data():
        raise ValueError(f"{curated_path} already holds a curated table")
    table.append(read_source(spark, curated, CURATED, "curated"))
    return table


def _create_scratch_copy(spark: SparkSession, data_dir: str) -> Table:
    source = get_table_path(data_dir, "pan_curated")
    return import_curated(spark, source, make_scratch_path(spark, "curated"))


def curate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending raw rows into a copy of the dataset's curated table and return the copy."""
    table = _create_scratch_copy(spark, data_dir)
    load_curated(
        spark, get_table_path(data_dir, "pan_raw"), table.path, batch_size=None
    )
    return table.read().drop("id")


def curate_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair gaps in a copy of the dataset's curated table and return the inserted rows."""
    table = _create_scratch_copy(spark, data_dir)
    report = repair_gaps(spark, get_table_path(data_dir, "pan_raw"), table.path)
    inserted_df = table.read().join(report.repaired_ids, "id_raw", "semi")
    return inserted_df.select(*CURATED.names).drop("id")


def curate_next_batch(
    spark: SparkSession, data_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Return the rows that the next scheduled curation batch would insert."""
    last_id = high_mark(read_table(spark, data_dir, "pan_curated"), "id_raw")
    batch, _ = get_next_batch(read_table(spark, data_dir, "pan_raw"), last_id, size)
    return curate(batch).drop("id")
