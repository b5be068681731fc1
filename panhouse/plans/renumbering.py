"""Fix line 2's double-applied vessel offset in every layer so that each vessel has one number.

A vessel number alone does not show whether it has already been corrected. The target number of
each reading is therefore computed once and persisted as a plan, which later steps apply per layer.
"""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from panhouse.functions.clock import distinct_days, is_in_days
from panhouse.functions.plant import LINE_2_OFFSET
from panhouse.operators.shift_kpis import shift_groups
from panhouse.plans.chain import LAKE_STAGES, ChainOptions, layer_counts, run_chain
from panhouse.plans.curation import import_curated
from panhouse.plans.shift_kpis import correct_shift_kpis, refresh_shift_kpis
from panhouse.schemas import SHIFT_GROUP_KEYS, SHIFT_KPIS
from panhouse.sources import layers
from panhouse.sources.bookmarks import Bookmark
from panhouse.sources.dataset import get_table_path
from panhouse.sources.layers import Locations
from panhouse.sources.safety import restore_lost_rows, safety_copy
from panhouse.sources.scratch import (
    materialize_with_metrics,
    make_scratch_path,
    scratch_scope,
)
from panhouse.sources.tables import Table, create_empty_df


@dataclass(frozen=True)
class RenumberingReport:
    """Counts of readings renumbered, KPI rows deleted and KPI rows recomputed by a run."""

    readings: int = 0
    groups_vacated: int = 0
    groups_refreshed: int = 0


def _build_renumbering_plan(curated_table: Table) -> DataFrame:
    """Load or create the plan: `id`, `data` and `planned` number of each double-offset reading."""
    bookmark = Bookmark(
        curated_table.spark,
        curated_table.control_file("renumbering.json"),
        {"plan": str},
    )
    if bookmark.load() is None:
        plan_name = f"renumbering-{uuid.uuid4().hex}"
        has_double_offset = (col("fluxo") == 2) & (col("cozedor") > 2 * LINE_2_OFFSET)
        target_vessel = (col("cozedor") - LINE_2_OFFSET).alias("planned")
        plan_df = (
            curated_table.read()
            .filter(has_double_offset)
            .select("id", "data", target_vessel)
        )
        plan_df.write.parquet(curated_table.control_file(plan_name))
        bookmark.save(plan=plan_name)
    return curated_table.spark.read.parquet(
        curated_table.control_file(bookmark.load()["plan"])
    )


def _renumber_readings(curated_table: Table, plan_df: DataFrame) -> int:
    joined_df = curated_table.read().join(plan_df.drop("data"), "id", "left")
    pending_counts = dict(
        joined_df.filter("cozedor != planned").groupBy("data").count().collect()
    )
    if pending_counts:
        renumbered_df = joined_df.withColumn(
            "cozedor", coalesce("planned", "cozedor")
        ).drop("planned")
        with safety_copy(
            curated_table, renumbered_df.filter(is_in_days("data", pending_counts))
        ) as staged_df:
            curated_table.overwrite_partitions(staged_df)
    return sum(pending_counts.values())


def _delete_orphaned_kpis(
    kpi_table: Table, curated_df: DataFrame, days: list[date]
) -> int:
    date_filter = is_in_days("data", days)
    join_keys = list(SHIFT_GROUP_KEYS)
    with scratch_scope(kpi_table.spark):
        orphaned_df, metrics = materialize_with_metrics(
            kpi_table.read()
            .filter(date_filter)
            .join(shift_groups(curated_df.filter(date_filter)), join_keys, "anti")[
                join_keys
            ],
            groups=count("*"),
            days=distinct_days("data"),
        )
        if metrics.groups:
            kpi_table.replace(
                create_empty_df(kpi_table.spark, SHIFT_KPIS),
                orphaned_df,
                is_in_days("data", metrics.days),
            )
    return metrics.groups


def renumber_vessels(
    spark: SparkSession, locations: Locations, options: ChainOptions | None = None
) -> RenumberingReport:
    """Subtract 5 from line 2's vessel numbers of 11 and above, from curated through to gold.

    Vessels that end up with the same number share KPI rows, which are recomputed from the readings.
    A rerun or restart completes the remaining work without correcting any number twice. Later
    ingests should use local numbering.
    """
    curated_table = Table(spark, locations.curated, layers.CURATED)
    restore_lost_rows(curated_table)
    plan_df = _build_renumbering_plan(curated_table)
    renumbered_count = _renumber_readings(curated_table, plan_df)
    days = plan_df.agg(distinct_days("data")).first()[0]
    deleted_count = _delete_orphaned_kpis(
        Table(spark, locations.shift_kpis, layers.SHIFT_KPIS),
        curated_table.read(),
        days,
    )
    kpi_report = correct_shift_kpis(
        spark, curated_table.read(), locations.shift_kpis, days
    )
    run_chain(spark, locations, LAKE_STAGES, options)
    return RenumberingReport(
        renumbered_count, deleted_count, kpi_report.groups_inserted
    )


def vessel_renumbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber a copy of the historical data and return each layer's counts by day and vessel."""
    locations = Locations.under(make_scratch_path(spark, "renumbering"))
    curated_df = import_curated(
        spark, get_table_path(data_dir, "pan_curated"), locations.curated
    ).read()
    refresh_shift_kpis(spark, curated_df, locations.shift_kpis, groups=curated_df)
    run_chain(spark, locations, LAKE_STAGES)
    renumber_vessels(spark, locations)
    return layer_counts(spark, locations).drop("raw_rows", "last_day")
