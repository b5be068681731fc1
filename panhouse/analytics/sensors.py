"""Sensor health: value profiling, stuck sensor detection and pairwise correlations."""

from datetime import timedelta
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from panhouse.functions.clock import interval, is_within, period_no
from panhouse.functions.columns import alias_columns
from panhouse.functions.measures import finite, is_finite, sample_deviation
from panhouse.functions.plant import MAX_SILENCE, is_boiling
from panhouse.operators.lookups import join_lookup
from panhouse.operators.percentiles import exact_percentiles
from panhouse.operators.sensors import aggregate_per_sensor, value_counts
from panhouse.operators.sequences import SLICE, with_slices
from panhouse.schemas import BLOCK, MEASURES, READING_ORDER, TIME
from panhouse.sources.dataset import read_table
from panhouse.sources.scratch import materialize


def profile_sensors(raw: DataFrame) -> DataFrame:
    """Count null, NaN and infinite values and summarise the finite ones, per block and sensor."""

    def build_profile_aggs(sensor: str) -> dict[str, Column]:
        value = finite(sensor)
        return {
            "null_rows": count_if(isnull(sensor)),
            "nan_rows": count_if(isnan(sensor)),
            "infinite_rows": count_if(F.abs(sensor) == float("inf")),
            "finite_rows": count(value),
            "lowest": F.min(value),
            "highest": F.max(value),
            "mean_value": avg(value),
            "std_dev": sample_deviation(value),
        }

    key = [BLOCK, "sensor"]
    stats = aggregate_per_sensor(raw, [BLOCK], build_profile_aggs)
    medians = exact_percentiles(
        materialize(value_counts(raw, [BLOCK])), key, {"median_value": 0.5}
    )
    *leading_cols, stddev_col = stats.columns
    return stats.join(medians, key, "left").select(
        *leading_cols, "median_value", stddev_col
    )


def _find_candidate_stuck_periods(readings: DataFrame) -> DataFrame:
    """Return one row per block and period in which at least one sensor may be stuck.

    A run lasting two periods fully covers one, which then has at most one distinct value. Only
    those periods and their neighbours need a row-level scan. The `stretches` array holds, for each
    candidate sensor, an id for its group of consecutive candidate periods, and null for the rest.
    """
    block_window = Window.partitionBy(BLOCK).orderBy("period")
    not_stuck, excluded, group_ids = {}, {}, []
    for sensor in MEASURES:
        min_value = F.min(finite(sensor))
        max_value = F.max(finite(sensor))
        not_stuck[sensor] = (min_value < max_value) | (max_value == 0)
        excluded[sensor] = count_if(sensor).over(block_window.rangeBetween(-1, 1)) == 3
        group_ids.append(when(~col(sensor), count_if(sensor).over(block_window)))
    return (
        readings.groupBy(BLOCK, "period")
        .agg(*alias_columns(not_stuck))
        .withColumns(excluded)
        .withColumn("stretches", array(*group_ids))
        .filter(~least(*MEASURES))
        .select(BLOCK, "period", "stretches")
    )


def _is_repeated_value(earlier: Column, later: Column) -> Column:
    is_same = (earlier["value"] == later["value"]) & (
        earlier["stretch"] == later["stretch"]
    )
    return (is_same & is_within(earlier[TIME], later[TIME], MAX_SILENCE)).eqNullSafe(
        True
    )


def _find_constant_segments(candidates: DataFrame) -> DataFrame:
    """Find constant-value segments per sensor and slice, with their `first` and `last` readings.

    Readings are exploded to one row per sensor only after the shuffle. `is_outer` marks segments
    at a slice boundary, which may continue in the adjacent slice.
    """
    slice_window = Window.partitionBy(BLOCK, SLICE, "sensor").orderBy(*READING_ORDER)
    reading = struct(*READING_ORDER, "value", "stretch")
    row_no = col("place")
    boundary_cols = {
        "opens": ~_is_repeated_value(lag(reading).over(slice_window), reading),
        "closes": ~_is_repeated_value(reading, lead(reading).over(slice_window)),
        "closes_slice": lead("id").over(slice_window).isNull(),
        "place": row_number().over(slice_window),
    }

    def get_start_value(value: Column) -> Column:
        return when(col("opens"), value).otherwise(lag(value).over(slice_window))

    return (
        candidates.repartition(BLOCK, SLICE)
        .select("*", posexplode("stretches").alias("sensor", "stretch"))
        .withColumn("value", array(*map(finite, MEASURES))[col("sensor")])
        .dropna(subset=["stretch", "value"])
        .withColumns(boundary_cols)
        .filter("opens OR closes")
        .withColumns(
            {
                "first": get_start_value(reading),
                "readings": row_no - get_start_value(row_no) + 1,
            }
        )
        .filter("closes")
        .withColumn("is_outer", (col("readings") == row_no) | col("closes_slice"))
        .select(
            BLOCK,
            SLICE,
            "sensor",
            "first",
            reading.alias("last"),
            "readings",
            "is_outer",
        )
    )


def find_stuck_runs(
    raw: DataFrame,
    min_duration: timedelta = timedelta(minutes=30),
    min_readings: int = 5,
) -> DataFrame:
    """Find runs in which a sensor repeats one value, excluding zero as idle flows read zero."""
    readings = with_slices(raw, READING_ORDER).withColumn(
        "period", period_no(TIME, min_duration // 2)
    )
    candidates = readings.join(
        materialize(_find_candidate_stuck_periods(readings)), [BLOCK, "period"]
    )
    first, last = col("first"), col("last")
    is_stuck = (col("readings") >= min_readings) & (first["value"] != 0)
    is_stuck &= last[TIME] >= first[TIME] + interval(min_duration)
    # Interior segments are complete runs and stay partitioned by slice. Boundary segments share
    # the partition where `lane` is null, so they can be merged across slices.
    window = Window.partitionBy(BLOCK, "sensor", "lane").orderBy(first)
    continues_run = (lag(SLICE).over(window) < col(SLICE)) & _is_repeated_value(
        lag(last).over(window), first
    )
    runs = (
        _find_constant_segments(candidates)
        .filter(col("is_outer") | is_stuck)
        .withColumn("lane", when(~col("is_outer"), col(SLICE)))
        .withColumn("goes_on", continues_run.eqNullSafe(True))
        .withColumn("run", count_if(~col("goes_on")).over(window))
        .groupBy(BLOCK, "sensor", "lane", "run")
        .agg(
            *alias_columns(
                {
                    "first": F.min(first),
                    "last": F.max(last),
                    "readings": F.sum("readings"),
                }
            )
        )
    )
    return runs.filter(is_stuck).select(
        first["id"].alias("first_id"),
        lit(list(MEASURES))[col("sensor")].alias("sensor"),
        BLOCK,
        first[TIME].alias("started_at"),
        last[TIME].alias("ended_at"),
        first["value"].alias("stuck_value"),
        "readings",
    )


def _compute_moments_by_pattern(readings: DataFrame, sensors: list[str]) -> DataFrame:
    """Compute counts, means, min/max and sums of centred products per block and `pattern`.

    `pattern` is a bitmask of the sensors with finite values. Rows with the same pattern contribute
    to the same pairs, so each sensor's sums are computed once rather than once per pair. Centring
    on the pattern's means avoids catastrophic cancellation.
    """
    key = [BLOCK, "pattern"]
    bits = [
        when(is_finite(name), 1 << bit).otherwise(0) for bit, name in enumerate(sensors)
    ]
    finite_values = {name: finite(name) for name in sensors}
    values = readings.select(
        "id", BLOCK, sum(bits).alias("pattern"), *alias_columns(finite_values)
    )
    pattern_stats = materialize(
        values.groupBy(*key).agg(
            count("*").alias("rows"),
            *(avg(name).alias(f"{name}_mean") for name in sensors),
            *(F.min(name).alias(f"{name}_low") for name in sensors),
            *(F.max(name).alias(f"{name}_high") for name in sensors),
        )
    )
    centred = join_lookup(values, pattern_stats, key, spread_by="id").withColumns(
        {name: col(name) - col(f"{name}_mean") for name in sensors}
    )
    products = [
        F.sum(col(a) * col(b)).alias(f"{a}_by_{b}")
        for a, b in combinations_with_replacement(sensors, 2)
    ]
    return centred.groupBy(*key).agg(*products).join(pattern_stats, key)


def _pair_moments(a: str, b: str) -> Column:
    fields = {"sensor_a": lit(a), "sensor_b": lit(b)}
    source_cols = {
        "rows": "rows",
        "aa": f"{a}_by_{a}",
        "ab": f"{a}_by_{b}",
        "bb": f"{b}_by_{b}",
    }
    for side, sensor in (("a", a), ("b", b)):
        source_cols |= {
            f"{side}_{stat}": f"{sensor}_{stat}" for stat in ("mean", "low", "high")
        }
    both_finite = isnotnull(source_cols["ab"])
    fields |= {
        name: when(both_finite, col(column)) for name, column in source_cols.items()
    }
    return struct(*alias_columns(fields))


def correlate_sensors(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per block and sensor pair over rows where both are finite."""
    sensors = sorted(MEASURES)
    key = [BLOCK, "sensor_a", "sensor_b"]
    moments = _compute_moments_by_pattern(readings, sensors).select(
        BLOCK,
        inline(array(*(_pair_moments(a, b) for a, b in combinations(sensors, 2)))),
    )
    pair_window = Window.partitionBy(*key)
    row_count = col("rows")
    for side in "ab":
        mean = col(f"{side}_mean")
        overall_mean = F.sum(row_count * mean).over(pair_window) / F.sum(
            row_count
        ).over(pair_window)
        moments = moments.withColumn(side, mean - overall_mean)

    def sum_comoments(x: str, y: str) -> Column:
        return F.sum(col(x + y) + row_count * col(x) * col(y))

    both_vary = (F.min("a_low") < F.max("a_high")) & (F.min("b_low") < F.max("b_high"))
    corr = try_divide(
        sum_comoments("a", "b"),
        sqrt(sum_comoments("a", "a")) * sqrt(sum_comoments("b", "b")),
    )
    clamped = when(F.abs(corr) > 1, signum(corr)).otherwise(corr)
    return moments.groupBy(*key).agg(
        zeroifnull(F.sum(row_count)).alias("pairs"),
        when(both_vary, clamped).alias("correlation"),
    )


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality and summary statistics per vessel and sensor, for maintenance."""
    return profile_sensors(read_table(spark, data_dir, "pan_raw"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that were stuck on one value for at least 30 minutes.

    The result has one row per stuck run. These values look plausible, so limit checks miss them.
    """
    return find_stuck_runs(read_table(spark, data_dir, "pan_raw"))


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise sensor correlations for each vessel while it is boiling.

    The result has one row per vessel and sensor pair. A correlation that differs from those of the
    other vessels may indicate a faulty instrument.
    """
    return correlate_sensors(
        read_table(spark, data_dir, "pan_raw").filter(is_boiling())
    )
