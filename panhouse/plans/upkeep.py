"""Plant table maintenance: compact closed date partitions and archive old raw readings."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    substring_index,
    when,
    xxhash64,
)

from panhouse.functions.clock import date_of, is_in_days, timestamp
from panhouse.functions.names import date_in_name
from panhouse.operators.lookups import BROADCAST_CELLS
from panhouse.plans.curation import import_curated, load_curated
from panhouse.plans.drills import stop_after
from panhouse.schemas import RAW, TIME
from panhouse.sources import layers
from panhouse.sources.dataset import read_tables
from panhouse.sources.layers import Locations
from panhouse.sources.listings import list_data_files
from panhouse.sources.safety import restore_lost_rows, safety_copy
from panhouse.sources.scratch import materialize, make_scratch_path, scratch_scope
from panhouse.sources.tables import Table

ROWS_PER_FILE = 1_000_000

# Default cutoff for the `raw_retention` query, which archives readings older than this.
SEASON_RETENTION_CUTOFF = datetime(2026, 9, 1, 12)


class RowCountMismatchError(RuntimeError):
    """Raised when a staged copy's row count differs from that of the files it would replace."""


@dataclass(frozen=True)
class CompactedDay:
    """A compacted date partition, with its row count and its file counts before and after."""

    day: date
    rows: int
    files_before: int
    files_after: int


@dataclass(frozen=True)
class RetentionReport:
    """Counts of raw rows archived and of expired rows retained because they are not yet curated."""

    archived: int = 0
    held_back: int = 0


def _read_with_file_path(table: Table) -> DataFrame:
    file_path = col("_metadata.file_path") if table.has_data() else lit("")
    return table.read().withColumn("_file", file_path)


def _count_files_per_day(table: Table) -> dict[date, int]:
    partition_date = date_in_name(substring_index("url", "/", -2))
    return dict(
        list_data_files(table.spark, table.path)
        .groupBy(partition_date)
        .count()
        .collect()
    )


def compact_curated(
    spark: SparkSession, curated_path: str, rows_per_file: int = ROWS_PER_FILE
) -> list[CompactedDay]:
    """Compact the files of every date partition except the latest, without changing any rows.

    A partition within `rows_per_file` ends up with one file, and a larger one with at most twice
    the minimum file count. Partitions that already comply are skipped, so a rerun is a no-op.
    """
    if rows_per_file < 1:
        raise ValueError(f"the row limit must be positive, not {rows_per_file}")
    table = Table(spark, curated_path, layers.CURATED)
    restore_lost_rows(table)
    files_before = _count_files_per_day(table)
    file_stats_df = (
        _read_with_file_path(table)
        .filter(isnotnull("data"))
        .groupBy("data", "_file")
        .count()
    )
    partition_stats = (
        file_stats_df.groupBy("data")
        .agg(F.sum("count"), F.max("count"), count("*"))
        .collect()
    )
    pending_counts = {}
    for day, row_count, largest_file_rows, non_empty_files in sorted(partition_stats)[
        :-1
    ]:
        max_files = (
            1
            if row_count <= rows_per_file
            else 2 * math.ceil(row_count / rows_per_file)
        )
        if largest_file_rows > rows_per_file or files_before.get(day, 0) > min(
            max_files, non_empty_files
        ):
            pending_counts[day] = row_count
    if not pending_counts:
        return []

    with safety_copy(
        table, table.read().filter(is_in_days("data", pending_counts))
    ) as staged_df:
        if dict(staged_df.groupBy("data").count().collect()) != pending_counts:
            raise RowCountMismatchError(
                f"{curated_path} changed while it was being compacted"
            )
        min_file_counts = [
            math.ceil(row_count / rows_per_file)
            for row_count in pending_counts.values()
        ]
        num_buckets = map_from_arrays(lit(list(pending_counts)), lit(min_file_counts))[
            col("data")
        ]
        table.overwrite_in_files(
            staged_df, pmod(xxhash64("id"), num_buckets), rows_per_file
        )
    files_after = _count_files_per_day(table)
    return [
        CompactedDay(day, row_count, files_before[day], files_after[day])
        for day, row_count in pending_counts.items()
    ]


def read_with_file_info(table: Table) -> DataFrame:
    """Read a table, adding `is_closed` (before the latest day) and `file_no` within each day."""
    df = _read_with_file_path(table)
    files_df = materialize(df.select("data", "_file").distinct())
    file_info_df = files_df.select(
        "_file",
        (col("data") < files_df.select(F.max("data")).scalar()).alias("is_closed"),
        row_number().over(Window.partitionBy("data").orderBy("_file")).alias("file_no"),
    )
    return df.join(materialize(file_info_df), "_file").drop("_file")


def _split_by_id(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (matched, unmatched) by whether their `id` is in `ids`.

    Only the id columns are compared, and the ids of the smaller subset are joined back. Full rows
    are shuffled only if both subsets are too large to broadcast.
    """
    if ids.isEmpty():
        return rows.limit(0), rows

    def join_and_count_ids(how: str) -> tuple[DataFrame, int]:
        joined_df = materialize(rows.select("id").join(ids, "id", how))
        return joined_df, joined_df.count()

    (lookup_df, id_count), join_types = join_and_count_ids("anti"), ("anti", "semi")
    if not id_count:
        return rows, rows.limit(0)
    if id_count > BROADCAST_CELLS and 2 * id_count > rows.count():
        (lookup_df, id_count), join_types = join_and_count_ids("semi"), ("semi", "anti")
    lookup_df = broadcast(lookup_df) if id_count <= BROADCAST_CELLS else lookup_df
    matched_df, unmatched_df = (rows.join(lookup_df, "id", how) for how in join_types)
    return matched_df, unmatched_df


def archive_raw(
    spark: SparkSession,
    at: Locations,
    cutoff: datetime,
    on_stored: Callable[[RetentionReport], None] | None = None,
) -> RetentionReport:
    """Move raw readings older than the cutoff to the archive, if they have been curated.

    `on_stored` is called after they are archived and before they are deleted from the raw table.
    If the run fails at that point, the next run finds them in the archive and only deletes them.
    """
    raw_table, archive_table = (
        Table(spark, path, layers.RAW) for path in (at.raw, at.raw_archive)
    )
    curated_ids_df = (
        Table(spark, at.curated, layers.CURATED).read().selectExpr("id_raw AS id")
    )
    restore_lost_rows(raw_table)
    is_expired = (col("data") <= cutoff.date()) & (col(TIME) < timestamp(cutoff))
    expired_df = raw_table.read().filter(is_expired)
    expired_count, min_id, max_id = expired_df.agg(
        count("*"), F.min("id"), F.max("id")
    ).first()
    in_id_range = col("id").between(min_id, max_id)
    with scratch_scope(spark):
        eligible_df, _ = _split_by_id(expired_df, curated_ids_df.filter(in_id_range))
        counts_by_day = dict(eligible_df.groupBy("data").count().collect())
        report = RetentionReport(
            sum(counts_by_day.values()), expired_count - sum(counts_by_day.values())
        )
        if not counts_by_day:
            return report
        date_filter = is_in_days("data", counts_by_day)
        _, unarchived_df = _split_by_id(
            eligible_df,
            archive_table.read().filter(date_filter & in_id_range).select("id"),
        )
        if not unarchived_df.isEmpty():
            archive_table.append(unarchived_df)
    if on_stored:
        on_stored(report)
    with scratch_scope(spark):
        archived_ids_df = (
            archive_table.read().filter(date_filter & is_expired).select("id")
        )
        _, retained_df = _split_by_id(
            raw_table.read().filter(date_filter & is_expired), archived_ids_df
        )
        recent_df = raw_table.read().filter(date_filter & ~is_expired.eqNullSafe(True))
        with safety_copy(raw_table, retained_df.unionByName(recent_df)) as staged_df:
            raw_table.replace(staged_df, None, date_filter)
    return report


def raw_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = SEASON_RETENTION_CUTOFF
) -> DataFrame:
    """Curate and archive table copies with one simulated crash; return each reading's status."""
    locations = Locations.under(make_scratch_path(spark, "retention"))
    raw_df, curated_df = read_tables(spark, data_dir, "pan_raw", "pan_curated")
    raw_table, archive_table = (
        Table(spark, path, layers.RAW)
        for path in (locations.raw, locations.raw_archive)
    )
    raw_table.append(raw_df.withColumn("data", date_of(TIME)))
    import_curated(spark, curated_df, locations.curated)
    load_curated(spark, raw_table.read(), locations.curated, batch_size=None)
    with stop_after(writes=1) as inject_failure:
        archive_raw(spark, locations, cutoff, on_stored=inject_failure)
    archive_raw(spark, locations, cutoff)
    status = when(col(TIME) < timestamp(cutoff), "held_back").otherwise("recent")
    archived_df = archive_table.read().select(
        *RAW.names, lit("archived").alias("status")
    )
    return archived_df.union(raw_table.read().select(*RAW.names, status))
