"""Repair: backfill raw rows skipped by the bookmark into the curated table and correct the KPIs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panhouse.plans.curation import import_curated, repair_gaps
from panhouse.plans.shift_kpis import (
    correct_shift_kpis,
    load_shift_kpis,
    read_shift_kpis,
)
from panhouse.sources import layers
from panhouse.sources.dataset import get_table_path
from panhouse.sources.layers import Locations
from panhouse.sources.scratch import make_scratch_path, scratch_scope
from panhouse.sources.tables import Source, Table


@dataclass(frozen=True)
class PlantRepairReport:
    """Counts of curated rows inserted and KPI rows recomputed by a repair."""

    rows_inserted: int
    groups_refreshed: int


def repair_plant_tables(
    spark: SparkSession, raw: Source, locations: Locations
) -> PlantRepairReport:
    """Backfill gaps in the curated table, then recompute every KPI row inconsistent with it.

    Stale rows are detected by comparing values, so this also completes an interrupted repair.
    """
    with scratch_scope(spark):
        inserted_count = repair_gaps(spark, raw, locations.curated).rows_inserted
    curated_df = Table(spark, locations.curated, layers.CURATED).read()
    kpi_report = correct_shift_kpis(spark, curated_df, locations.shift_kpis)
    return PlantRepairReport(inserted_count, kpi_report.groups_inserted)


def repaired_shift_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build KPIs from a copy of the curated table, repair both tables and return the KPIs."""
    locations = Locations.under(make_scratch_path(spark, "repair"))
    curated_table = import_curated(
        spark, get_table_path(data_dir, "pan_curated"), locations.curated
    )
    load_shift_kpis(spark, curated_table.read(), locations.shift_kpis)
    repair_plant_tables(spark, get_table_path(data_dir, "pan_raw"), locations)
    return read_shift_kpis(spark, locations.shift_kpis)
