"""Ingest: decode landed controller frames into raw readings and quarantine failed reads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panhouse.functions.clock import date_of, distinct_days, is_in_days
from panhouse.operators.frames import Numbering, decode_frames, get_failed_reads
from panhouse.schemas import FRAMES, RAW, TIME, resolve_source_schema
from panhouse.sources import files, layers
from panhouse.sources.changes import oldest_new_file
from panhouse.sources.database import Database
from panhouse.sources.dataset import read_table, get_table_path
from panhouse.sources.layers import Locations
from panhouse.sources.scratch import make_scratch_path
from panhouse.sources.tables import Source, Table, read_landing_files


@dataclass(frozen=True)
class IngestReport:
    """Number of rows a run appended to the raw and quarantine tables."""

    readings: int = 0
    rejects: int = 0


def _dedup_scope_filter(frames_df: DataFrame) -> Column:
    """Build a predicate that limits the duplicate check to the frames' dates and id range."""
    min_id, max_id, days = frames_df.agg(
        F.min("id"), F.max("id"), distinct_days(date_of(TIME))
    ).first()
    return col("id").between(min_id, max_id) & is_in_days("data", days)


def _append_new(table: Table, df: DataFrame, scope_filter: Column) -> int:
    return table.append_unseen(df.withColumn("data", date_of(TIME)), "id", scope_filter)


def store_frames(
    frames_df: DataFrame, readings_df: DataFrame, raw_path: str, quarantine_path: str
) -> IngestReport:
    """Append the decoded readings and quarantine the failed reads, skipping existing ids."""
    raw_table = Table(frames_df.sparkSession, raw_path, layers.RAW)
    quarantine_table = Table(
        frames_df.sparkSession, quarantine_path, layers.FRAME_QUARANTINE
    )
    scope_filter = (
        _dedup_scope_filter(frames_df)
        if raw_table.has_data() or quarantine_table.has_data()
        else lit(False)
    )
    return IngestReport(
        readings=_append_new(raw_table, readings_df, scope_filter),
        rejects=_append_new(
            quarantine_table, get_failed_reads(frames_df), scope_filter
        ),
    )


def ingest_frames(
    spark: SparkSession,
    frames: Source,
    raw_path: str,
    quarantine_path: str,
    numbering: Numbering = "plant",
) -> IngestReport:
    """Ingest frames idempotently, deduplicating across redeliveries and reruns.

    For a directory source, files are checkpointed after they are ingested. Files older than the
    oldest unprocessed file are not read again.
    """

    def ingest_batch(since: int | None = None) -> IngestReport:
        frames_df = read_landing_files(spark, frames, FRAMES, "frame", since)
        return store_frames(
            frames_df, decode_frames(frames_df, numbering), raw_path, quarantine_path
        )

    if isinstance(frames, DataFrame):
        return ingest_batch()
    if not files.exists(spark, frames):
        raise FileNotFoundError(f"there are no landed frames at {frames}")
    with oldest_new_file(frames, Table(spark, raw_path, layers.RAW)) as since:
        return IngestReport() if since is None else ingest_batch(since)


def ingest_into_database(
    database: Database,
    frames: Source,
    raw_table: str,
    quarantine_path: str,
    numbering: Numbering = "plant",
) -> IngestReport:
    """Ingest new frames into a database table in one transaction. NaN and infinity become null."""
    if database.assigns_ids:
        raise ValueError(
            "repeated frames are told by their ids, so the raw table must keep those"
        )
    frames_df = read_landing_files(database.spark, frames, FRAMES, "frame")
    columns = resolve_source_schema(RAW, database.read(raw_table), raw_table).names
    min_id = frames_df.agg(F.min("id")).first()[0]
    if min_id is None:
        return IngestReport()
    existing_df = database.read_in_ranges(raw_table, "id", above=min_id - 1)
    new_df = (
        decode_frames(frames_df, numbering)
        .join(existing_df, "id", "anti")
        .toDF(*columns)
    )
    quarantine_table = Table(database.spark, quarantine_path, layers.FRAME_QUARANTINE)
    return IngestReport(
        readings=database.insert(new_df, raw_table),
        rejects=_append_new(
            quarantine_table,
            get_failed_reads(frames_df),
            _dedup_scope_filter(frames_df),
        ),
    )


def frame_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the frames in `data_dir` into a new raw table and return that table."""
    locations = Locations.under(make_scratch_path(spark, "ingest"))
    ingest_frames(
        spark,
        get_table_path(data_dir, "pan_frames"),
        locations.raw,
        locations.frame_quarantine,
    )
    return Table(spark, locations.raw, layers.RAW).read().select(*RAW.names)


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed controller reads with their reject reasons."""
    return get_failed_reads(read_table(spark, data_dir, "pan_frames"))
