"""Steam and feed reports: consumption and efficiency per vessel, and peak demand per line."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    median,
    rank,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from panhouse.functions.clock import HOUR, date_of, floor_time, to_micros
from panhouse.functions.measures import finite, is_plausible, plausible_or_null
from panhouse.functions.plant import (
    CHARGING,
    DISCHARGING,
    has_known_state,
    is_boiling,
    shift_of,
)
from panhouse.operators.batches import find_batches
from panhouse.operators.sequences import total, with_slices
from panhouse.operators.timeline import with_hold_duration
from panhouse.schemas import BLOCK, READING_ORDER, STATE, TIME
from panhouse.sources.dataset import read_table, read_tables

STEAM = "vazao_vapor"
FEED = "vazao_alimentacao"
CONDENSATE = "condensado"

# Values are rounded to this many decimal places before ranking.
_RANKING_DECIMALS = 6
_SHIFT_KEY = ["data", "turno", BLOCK]


def _with_shift(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumns(
        {"data": date_of(timestamp_col), "turno": shift_of(timestamp_col)}
    )


def _integrate_hourly_rate(rate: Column) -> Column:
    """Return an aggregate that integrates an hourly rate over each reading's hold duration."""
    return zeroifnull(F.sum(rate * col("hold"))) / to_micros(HOUR)


def _valid_flow_or_zero(flow_col: str) -> Column:
    """Return the flow, or 0 if it is null, non-finite or negative."""
    return greatest(finite(flow_col), lit(0.0))


def compute_shift_consumption(raw: DataFrame) -> DataFrame:
    """Sum steam, feed and condensate per shift and block, ignoring missing and negative flows."""
    return (
        _with_shift(with_hold_duration(raw), TIME)
        .groupBy(*_SHIFT_KEY)
        .agg(
            _integrate_hourly_rate(lit(1)).alias("held_hours"),
            _integrate_hourly_rate(_valid_flow_or_zero(STEAM)).alias("steam_t"),
            _integrate_hourly_rate(_valid_flow_or_zero(FEED)).alias("feed_m3"),
            _integrate_hourly_rate(_valid_flow_or_zero(CONDENSATE)).alias(
                "condensate_t"
            ),
        )
        .withColumn("condensate_return", try_divide("condensate_t", "steam_t"))
    )


def compute_batch_consumption(raw: DataFrame, poll_blocks: DataFrame) -> DataFrame:
    """Compute each complete batch's steam, feed and steam per cubic metre of vessel volume.

    Flows outside the instrument's range count as zero. Hold durations and batch detection use the
    same slices, so the readings are shuffled only once.
    """
    readings = with_hold_duration(
        with_slices(raw.filter(has_known_state()), READING_ORDER)
    )
    hours = col("hold") / to_micros(HOUR)
    flow_cols = {"steam_t": STEAM, "feed_m3": FEED}
    usage_aggs = {
        name: total(zeroifnull(plausible_or_null(flow)) * hours)
        for name, flow in flow_cols.items()
    }
    batches = find_batches(readings, **usage_aggs).filter("is_complete")
    return batches.join(poll_blocks, BLOCK, "left").select(
        col("first.id").alias("first_id"),
        BLOCK,
        "grade",
        col("first")[TIME].alias("started_at"),
        col("last")[TIME].alias("ended_at"),
        *usage_aggs,
        try_divide("steam_t", "volume_m3").alias("steam_per_m3"),
    )


def rank_by_steam_intensity(raw: DataFrame, poll_blocks: DataFrame) -> DataFrame:
    """Rank the vessels in `poll_blocks` by daily steam per unit of feed within each grade."""
    daily_intensity = (
        raw.filter((finite(STEAM) >= 0) & (finite(FEED) >= 0))
        .groupBy(date_of(TIME).alias("data"), BLOCK)
        .agg(
            count("*").alias("readings"),
            F.sum(STEAM).alias("steam"),
            F.sum(FEED).alias("feed"),
        )
        .filter(col("feed") > 0)
        .withColumn("intensity", col("steam") / col("feed"))
    )
    # Each window partition is bounded by the size of `poll_blocks`.
    grade_window = Window.partitionBy("data", "grade")
    return daily_intensity.join(poll_blocks, BLOCK).select(
        "data",
        BLOCK,
        "pan_name",
        "grade",
        "readings",
        "intensity",
        rank()
        .over(grade_window.orderBy(F.round("intensity", _RANKING_DECIMALS)))
        .alias("grade_rank"),
        median("intensity").over(grade_window).alias("grade_median"),
    )


def find_steam_peaks(
    raw: DataFrame, top_n: int = 3, period: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Find each line's top periods per day by steam demand, the sum of its vessels' mean flows."""
    demands = (
        raw.filter(is_plausible(STEAM))
        .groupBy("fluxo", floor_time(TIME, period).alias("quarter_start"), BLOCK)
        .agg(avg(STEAM).alias("flow"))
        .groupBy("fluxo", "quarter_start")
        .agg(
            F.sum("flow").alias("demand"),
            count("*").alias("pans_reporting"),
            count_if(col("flow") > 0).alias("pans_drawing"),
        )
        .withColumn("data", date_of("quarter_start"))
    )
    rank_window = Window.partitionBy("fluxo", "data").orderBy(
        F.round("demand", _RANKING_DECIMALS).desc(), "quarter_start"
    )
    ranked = demands.withColumn("peak_no", row_number().over(rank_window))
    return ranked.filter(col("peak_no") <= top_n).select(
        "fluxo",
        "data",
        "peak_no",
        "quarter_start",
        "demand",
        "pans_reporting",
        "pans_drawing",
    )


def _aggregate_shift_operation(raw: DataFrame) -> DataFrame:
    in_batch = col(STATE).between(CHARGING, DISCHARGING)
    has_valid_flows = is_plausible(STEAM) & is_plausible(FEED)
    readings = _with_shift(with_hold_duration(raw), TIME)
    return readings.groupBy(*_SHIFT_KEY).agg(
        _integrate_hourly_rate(has_known_state().cast("int")).alias("observed_hours"),
        _integrate_hourly_rate(in_batch.cast("int")).alias("batch_hours"),
        _integrate_hourly_rate(when(has_valid_flows, col(STEAM))).alias("steam_t"),
        _integrate_hourly_rate(when(has_valid_flows, col(FEED))).alias("feed_m3"),
        avg(when(is_boiling(), plausible_or_null("pureza"))).alias("online_purity"),
    )


def compute_efficiency(
    raw: DataFrame, poll_blocks: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute overall efficiency (0 to 1) per shift and vessel as the product of three factors.

    `utilisation`     time spent in a batch, as a fraction of the time with a known state
    `steam_economy`   feed boiled per tonne of steam, relative to the grade's daily ratio
    `quality`         purity (from lab samples if available), relative to the grade's daily mean

    Ratios to the grade are capped at 1 so that one factor cannot mask another. A factor that cannot
    be measured is null, and so is the efficiency, except that a vessel that never boiled scores 0.
    Vessels missing from `poll_blocks` are compared with each other.
    """
    lab_stats = (
        _with_shift(samples.filter(col("pureza_lab").between(0, 100)), "sampled_at")
        .groupBy(*_SHIFT_KEY)
        .agg(count("*").alias("lab_samples"), avg("pureza_lab").alias("lab_purity"))
    )
    shifts = (
        _aggregate_shift_operation(raw)
        .join(lab_stats, _SHIFT_KEY, "left")
        .join(poll_blocks, BLOCK, "left")
        .withColumn("feed_per_steam", try_divide("feed_m3", "steam_t"))
        .withColumn("purity", coalesce("lab_purity", "online_purity"))
    )

    def capped_ratio(col_name: str, baseline: Column) -> Column:
        ratio = try_divide(col_name, baseline)
        return when(ratio > 1, 1.0).otherwise(ratio)

    grade_window = Window.partitionBy("data", "grade")
    grade_economy = try_divide(
        F.sum("feed_m3").over(grade_window), F.sum("steam_t").over(grade_window)
    )
    efficiency = col("utilisation") * col("steam_economy") * col("quality")
    return shifts.select(
        *_SHIFT_KEY,
        "pan_name",
        "grade",
        "observed_hours",
        "steam_t",
        "feed_m3",
        try_divide("feed_m3", "volume_m3").alias("fillings"),
        "feed_per_steam",
        zeroifnull("lab_samples").alias("lab_samples"),
        "purity",
        try_divide("batch_hours", "observed_hours").alias("utilisation"),
        capped_ratio("feed_per_steam", grade_economy).alias("steam_economy"),
        capped_ratio("purity", avg("purity").over(grade_window)).alias("quality"),
    ).withColumn("efficiency", when(col("utilisation") == 0, 0.0).otherwise(efficiency))


def steam_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tonnes of steam and condensate and cubic metres of feed per vessel and shift.

    Flows are weighted by each reading's hold duration, so the polling rate does not matter.
    """
    return compute_shift_consumption(read_table(spark, data_dir, "pan_raw"))


def batch_steam_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report steam and feed consumption for each complete batch."""
    return compute_batch_consumption(
        *read_tables(spark, data_dir, "pan_raw", "poll_blocks")
    )


def steam_intensity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily ranking of each grade's vessels by steam per unit of feed.

    Returns one row per day and vessel in `poll_blocks`. Grades need different amounts of steam, so
    each is ranked separately.
    """
    return rank_by_steam_intensity(
        *read_tables(spark, data_dir, "pan_raw", "poll_blocks")
    )


def line_steam_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's top three 15-minute periods of steam demand per day.

    The number of vessels drawing steam at once shows whether staggering batches would lower a peak.
    """
    return find_steam_peaks(read_table(spark, data_dir, "pan_raw"))


def pan_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report utilisation, steam economy, quality and their product per vessel and shift.

    The product identifies underperforming vessels and shifts, and the three factors explain why.
    """
    return compute_efficiency(
        *read_tables(spark, data_dir, "pan_raw", "poll_blocks", "lab_samples")
    )
