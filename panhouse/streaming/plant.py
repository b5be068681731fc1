"""Near-real-time plant pipeline: frames to raw readings, curated rows and shift KPIs.

Rows are deduplicated against the stored tables rather than in streaming state, so a frame is
counted once no matter how late it is redelivered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from panhouse.operators.curation import curate, filter_loadable
from panhouse.operators.frames import Numbering, decode_frames
from panhouse.plans.curation import CurationTarget
from panhouse.plans.ingest import ingest_frames, store_frames
from panhouse.plans.shift_kpis import refresh_shift_kpis
from panhouse.schemas import CURATED, FRAMES, RAW, SHIFT_GROUP_KEYS
from panhouse.sources import files, layers
from panhouse.sources.layers import Locations
from panhouse.sources.scratch import materialize
from panhouse.sources.tables import Table
from panhouse.streaming.arrivals import (
    AVAILABLE_NOW,
    Cadence,
    start_foreach_batch,
    read_file_stream,
    read_file_snapshot,
)


class MissingHistoryError(ValueError):
    """The KPI table aggregates rows the stream cannot read, so recomputing would lose them."""


def _append_curated(target: CurationTarget, curated: DataFrame) -> None:
    min_id, max_id = curated.agg(F.min("id_raw"), F.max("id_raw")).first()
    if min_id is not None:
        target.append(curated.dropDuplicates(["id_raw"]), min_id, max_id)


def start_ingest(
    spark: SparkSession,
    frames_folder: str,
    raw_path: str,
    quarantine_path: str,
    cadence: Cadence = AVAILABLE_NOW,
    numbering: Numbering = "plant",
) -> StreamingQuery:
    """Append each incoming frame to the raw table or the quarantine table exactly once."""

    def process_batch(frames: DataFrame) -> None:
        ingest_frames(spark, frames, raw_path, quarantine_path, numbering)

    frame_stream = read_file_stream(spark, frames_folder, FRAMES, "frame", cadence)
    return start_foreach_batch(
        frame_stream, Table(spark, raw_path, layers.RAW), cadence, process_batch
    )


def start_curation(
    spark: SparkSession,
    raw_folder: str,
    curated_path: str,
    cadence: Cadence = AVAILABLE_NOW,
) -> StreamingQuery:
    """Curate each incoming reading that is not yet stored, even if its id arrives out of order."""
    curated_stream = curate(
        filter_loadable(read_file_stream(spark, raw_folder, RAW, "raw", cadence))
    )
    target = CurationTarget.open(spark, curated_path)
    return start_foreach_batch(
        curated_stream,
        target.table,
        cadence,
        lambda curated: _append_curated(target, curated),
    )


def start_shift_kpis(
    spark: SparkSession,
    curated_folder: str,
    kpi_path: str,
    cadence: Cadence = AVAILABLE_NOW,
    history: str | None = None,
) -> StreamingQuery:
    """Recompute KPIs for shifts affected by incoming curated rows, even late or duplicate ones.

    Each shift is computed from the rows in `curated_folder`, deduplicated by raw id. If the KPI
    table was populated from another table, `history` must point to that table.
    """

    def read_curated_snapshot(session: SparkSession) -> DataFrame:
        df = read_file_snapshot(session, curated_folder, layers.CURATED)[CURATED.names]
        if history:
            df = df.union(
                read_file_snapshot(session, history, layers.CURATED)[CURATED.names]
            )
        return df

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated = read_curated_snapshot(batch_df.sparkSession).dropDuplicates(
            [*SHIFT_GROUP_KEYS, "id_raw"]
        )
        refresh_shift_kpis(
            batch_df.sparkSession, deduplicated, kpi_path, groups=batch_df
        )

    table = Table(spark, kpi_path, layers.SHIFT_KPIS)
    if table.has_data() and not files.exists(spark, table.control_file("checkpoint")):
        last_raw_ids = table.read().select(col("ultimo_raw_id").alias("id_raw"))
        if not last_raw_ids.join(
            read_curated_snapshot(spark), "id_raw", "anti"
        ).isEmpty():
            raise MissingHistoryError(
                f"{kpi_path} counts rows that are not in {curated_folder}"
            )
    table.check()
    curated_stream = read_file_stream(
        spark, curated_folder, CURATED, "curated", cadence
    )
    return start_foreach_batch(curated_stream, table, cadence, process_batch)


def start_plant_pipeline(
    spark: SparkSession,
    locations: Locations,
    cadence: Cadence = AVAILABLE_NOW,
    numbering: Numbering = "plant",
) -> StreamingQuery:
    """Load each micro-batch of frames into the raw, curated and KPI tables, in that order.

    Every step processes the whole batch, not just the rows the previous step inserted, so a
    replay completes the downstream tables even if the upstream ones already contain its rows.
    """
    target = CurationTarget.open(spark, locations.curated)
    kpis = Table(spark, locations.shift_kpis, layers.SHIFT_KPIS)
    kpis.check()

    def process_batch(frames: DataFrame) -> None:
        readings = materialize(decode_frames(frames, numbering))
        store_frames(frames, readings, locations.raw, locations.frame_quarantine)
        curated = curate(filter_loadable(readings))
        _append_curated(target, curated)
        refresh_shift_kpis(spark, target.table.read(), kpis.path, groups=curated)

    frame_stream = read_file_stream(spark, locations.frames, FRAMES, "frame", cadence)
    return start_foreach_batch(frame_stream, kpis, cadence, process_batch)
