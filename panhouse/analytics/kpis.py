"""Management reports on process KPIs: production days, rollups, shift comparisons and trends.

Means are always computed over individual readings. Multi-level reports aggregate sums and
counts to avoid averaging averages.
"""

from collections.abc import Mapping
from datetime import time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping_id,
    least,
    lit,
    size,
    trunc,
    try_divide,
    unix_date,
    when,
)

from panhouse.functions.clock import (
    date_of,
    interval,
    to_micros,
    micros_of_day,
    since_midnight,
)
from panhouse.functions.columns import alias_columns
from panhouse.functions.measures import finite, finite_mean, is_finite
from panhouse.operators.curation import curate
from panhouse.schemas import BLOCK, SHIFT_GROUP_KEYS, TIME
from panhouse.sources.dataset import read_table, read_tables

PLANT_UTC_OFFSET = timedelta(hours=-3)
LOCAL_SHIFT_STARTS = {"A": time(6), "B": time(14), "C": time(22)}

# Grain labels, indexed by the number of shift group keys that have been rolled up.
_GRAINS = ["vessel", "line", "shift", "day", "total"]


def compute_production_day_kpis(
    raw: DataFrame,
    shift_starts: Mapping[str, time] = LOCAL_SHIFT_STARTS,
    utc_offset: timedelta = PLANT_UTC_OFFSET,
) -> DataFrame:
    """Compute shift KPIs in plant local time, without splitting night shifts at midnight."""
    starts = sorted(
        (since_midnight(start), name) for name, start in shift_starts.items()
    )
    day_start = starts[0][0]
    # Offset the timestamps so that the production day starts at midnight.
    production_time = col(TIME) + interval(utc_offset - day_start)
    shift_cases = [
        when(micros_of_day(production_time) >= to_micros(start - day_start), name)
        for start, name in reversed(starts)
    ]
    measures = ("temperatura", "brix", "pureza", "vazao_vapor")
    return raw.groupBy(
        date_of(production_time).alias("production_day"),
        coalesce(*shift_cases).alias("turno"),
        BLOCK,
    ).agg(
        count("*").alias("readings"),
        *(finite_mean(m).alias(f"{m}_mean") for m in measures),
    )


def roll_up_kpis(curated: DataFrame) -> DataFrame:
    """Roll up KPIs by vessel, line, shift, day and grand total.

    Readings are pre-aggregated so that the rollup only expands vessel-level rows.
    """
    measures = ("brix", "pureza", "vazao_vapor")
    vessel_totals = curated.groupBy(*SHIFT_GROUP_KEYS).agg(
        count("*").alias("readings"),
        *(F.sum(finite(m)).alias(f"{m}_sum") for m in measures),
        *(count(finite(m)).alias(f"{m}_count") for m in measures),
    )
    means = {
        f"{m}_mean": try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_count"))
        for m in measures
    }
    grain = lit(_GRAINS)[bit_count(grouping_id())]
    rolled_up = vessel_totals.rollup(*SHIFT_GROUP_KEYS).agg(
        grain.alias("grain"), F.sum("readings").alias("readings"), *alias_columns(means)
    )
    return rolled_up.select("grain", *SHIFT_GROUP_KEYS, "readings", *means)


def compare_shifts(curated: DataFrame) -> DataFrame:
    """Pivot the three shifts into one row per day and vessel, and add their steam flow spread."""
    shift_filters = {name.lower(): col("turno") == name for name in "ABC"}

    def build_shift_means(prefix: str, measure: str) -> dict[str, Column]:
        value = finite(measure)
        return {
            f"{prefix}_{name}": avg(when(in_shift, value))
            for name, in_shift in shift_filters.items()
        }

    counts = {
        f"readings_{suffix}": count_if(in_shift)
        for suffix, in_shift in shift_filters.items()
    }
    steam_means = build_shift_means("vapor", "vazao_vapor")
    non_null_means = array_compact(array(*steam_means))
    return (
        curated.groupBy("data", "fluxo", "cozedor")
        .agg(
            *alias_columns(counts | build_shift_means("pureza", "pureza") | steam_means)
        )
        .withColumn(
            "vapor_spread",
            when(
                size(non_null_means) > 1, greatest(*steam_means) - least(*steam_means)
            ),
        )
    )


def compute_daily_trend(raw: DataFrame, measure: str) -> DataFrame:
    """Compute each block's daily, 7-day and month-to-date means, and day-over-day change."""
    daily_totals = (
        raw.filter(is_finite(measure))
        .groupBy(BLOCK, date_of(TIME).alias("data"))
        .agg(count("*").alias("readings"), F.sum(measure).alias("total"))
    )

    def mean_over(window: WindowSpec) -> Column:
        return F.sum("total").over(window) / F.sum("readings").over(window)

    date_window = Window.partitionBy(BLOCK).orderBy(unix_date("data"))
    month_window = Window.partitionBy(BLOCK, trunc("data", "month")).orderBy("data")
    daily_mean = col("total") / col("readings")
    return daily_totals.select(
        BLOCK,
        "data",
        "readings",
        daily_mean.alias(f"{measure}_mean"),
        (daily_mean - mean_over(date_window.rangeBetween(-1, -1))).alias("day_change"),
        mean_over(date_window.rangeBetween(-6, 0)).alias("trailing_mean"),
        mean_over(month_window).alias("month_mean"),
    )


def _anti_join_on_raw_id(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows of `left` whose raw id is not in `right`, joining only the id range overlap."""
    id_bounds = (F.min("id_raw"), F.max("id_raw"))
    min_ids, max_ids = zip(
        *left.agg(*id_bounds).union(right.agg(*id_bounds)).collect(), strict=True
    )
    if None in min_ids:
        return left
    in_overlap = col("id_raw").between(max(min_ids), min(max_ids))
    unmatched = left.filter(in_overlap).join(right.filter(in_overlap), "id_raw", "anti")
    return left.filter(~in_overlap).unionByName(unmatched)


def build_weekly_history(
    silver: DataFrame, curated: DataFrame, raw: DataFrame
) -> DataFrame:
    """Compute reading counts and mean brix per week and vessel, deduplicated across layers.

    The curated table takes precedence, then raw rows not yet loaded, then rows only in silver.
    """
    columns = ["id_raw", "data", "cozedor", finite("brix").alias("brix")]
    curated_rows = curated.select(*columns)
    raw_rows = curate(raw).select(*columns)
    silver_rows = silver.withColumn("data", date_of("data_ref")).select(*columns)
    silver_rows = silver_rows.dropna(subset=["id_raw", "data"])
    rows_by_layer = {
        "silver_rows": _anti_join_on_raw_id(
            silver_rows.distinct(), curated_rows.union(raw_rows)
        ),
        "curated_rows": curated_rows,
        "raw_rows": _anti_join_on_raw_id(raw_rows, curated_rows),
    }
    labelled = [
        df.withColumn("layer", lit(layer)) for layer, df in rows_by_layer.items()
    ]
    daily_totals = (
        reduce(DataFrame.unionByName, labelled)
        .groupBy("data", "cozedor")
        .agg(
            *(count_if(col("layer") == layer).alias(layer) for layer in rows_by_layer),
            F.sum("brix").alias("brix_sum"),
            count("brix").alias("brix_count"),
        )
    )
    return daily_totals.groupBy(
        trunc("data", "week").alias("week_start"), "cozedor"
    ).agg(
        *(F.sum(layer).alias(layer) for layer in rows_by_layer),
        count("*").alias("active_days"),
        try_divide(F.sum("brix_sum"), F.sum("brix_count")).alias("brix_mean"),
    )


def production_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shift KPIs in plant local time, without splitting night shifts at midnight.

    Returns one row per production day, shift and vessel, matching the crews' shift schedule.
    """
    return compute_production_day_kpis(read_table(spark, data_dir, "pan_raw"))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report KPIs at five aggregation levels, from vessel to grand total.

    `grain` identifies each row's level, and rolled-up key columns are null.
    """
    return roll_up_kpis(read_table(spark, data_dir, "pan_curated"))


def shift_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purity and steam flow across the three shift crews.

    Returns one row per day and vessel.
    """
    return compare_shifts(read_table(spark, data_dir, "pan_curated"))


def daily_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily purity per vessel with day-over-day change, 7-day and month-to-date means."""
    return compute_daily_trend(read_table(spark, data_dir, "pan_raw"), "pureza")


def season_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly history per vessel from the silver, curated and raw tables.

    Each layer holds only part of a season. Readings present in several layers are counted once.
    """
    return build_weekly_history(
        *read_tables(spark, data_dir, "pan_silver", "pan_curated", "pan_raw")
    )
