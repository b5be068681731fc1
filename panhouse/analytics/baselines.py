"""Outlier-robust baselines for each vessel, batch state and sensor.

Readings are first aggregated into value counts. All subsequent passes run on those counts rather
than on the raw readings.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    sqrt,
    try_divide,
)

from panhouse.functions.measures import finite, unpivot_sensors
from panhouse.operators.lookups import join_lookup
from panhouse.operators.percentiles import exact_percentiles
from panhouse.operators.sensors import pivot_by_sensor, value_counts
from panhouse.schemas import BLOCK, MEASURES, STATE
from panhouse.sources.dataset import read_table
from panhouse.sources.scratch import materialize, materialize_with_metrics

# Scales the median absolute deviation (MAD) so scores match z-scores for normally distributed data.
_MAD_SCALE = 0.6745

_PHASE_KEYS = [BLOCK, STATE]
_SERIES_KEYS = [BLOCK, STATE, "sensor"]


def _count_series_values(raw: DataFrame) -> DataFrame:
    return materialize(value_counts(raw.filter(isnotnull(STATE)), _PHASE_KEYS))


def _with_medians(counts: DataFrame) -> DataFrame:
    """Add each series' reading count (`readings`) and exact median (`centre`)."""
    medians, metrics = materialize_with_metrics(
        exact_percentiles(counts, _SERIES_KEYS, {"centre": 0.5}).withColumnRenamed(
            "size", "readings"
        ),
        series=F.count("*"),
    )
    return join_lookup(
        counts, medians, _SERIES_KEYS, spread_by="value", size=metrics.series
    )


def compute_median_and_mad(raw: DataFrame) -> DataFrame:
    """Compute each series' exact median (`centre`) and median absolute deviation (`spread`)."""
    deviation = F.abs(col("value") - col("centre"))
    deviations = _with_medians(_count_series_values(raw)).withColumn("value", deviation)
    return exact_percentiles(
        deviations, [*_SERIES_KEYS, "centre"], {"spread": 0.5}
    ).drop("size")


def find_outliers(raw: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find values whose absolute modified z-score exceeds `threshold`, skipping zero-MAD series."""
    nonzero_mad_stats = compute_median_and_mad(raw).filter(col("spread") > 0)
    baselines = materialize(
        pivot_by_sensor(nonzero_mad_stats, _PHASE_KEYS, ["centre", "spread"])
    )

    def score_sensor(sensor: str) -> dict[str, Column]:
        value = finite(sensor)
        median = col(f"{sensor}_centre")
        mad = col(f"{sensor}_spread")
        score = try_divide(_MAD_SCALE * (value - median), mad)
        return {"observed": value, "centre": median, "spread": mad, "score": score}

    scores = {sensor: score_sensor(sensor) for sensor in MEASURES}
    max_abs_score = greatest(*(F.abs(columns["score"]) for columns in scores.values()))
    return (
        join_lookup(raw, baselines, _PHASE_KEYS, spread_by="id")
        .select(
            "id",
            *_PHASE_KEYS,
            unpivot_sensors(scores.get, only_if=max_abs_score > threshold),
        )
        .filter(F.abs("score") > threshold)
        .select("id", "sensor", *_PHASE_KEYS, "observed", "centre", "spread", "score")
    )


def _compute_mean_and_std(counts: DataFrame) -> DataFrame:
    """Compute each series' `mean` and `std`, using median-centred sums to avoid cancellation."""
    weight = col("weight")
    offset = col("value") - col("centre")
    count = F.sum(weight)
    sum_offsets = F.sum(weight * offset)
    sum_squares = F.sum(weight * offset * offset)
    min_value = F.min("value")
    max_value = F.max("value")
    return counts.groupBy(*_SERIES_KEYS, "readings", "centre").agg(
        count.alias("kept"),
        min_value.alias("low"),
        max_value.alias("high"),
        (col("centre") + sum_offsets / count).alias("mean"),
        sqrt(
            try_divide(sum_squares - sum_offsets * sum_offsets / count, count - 1)
        ).alias("std"),
    )


def compute_clipped_baselines(
    raw: DataFrame, num_sigmas: float = 3.0, max_iterations: int = 5
) -> DataFrame:
    """Compute each series' mean and standard deviation with iterative sigma clipping.

    The retained values always form an interval, so only a few statistics per series are carried
    between iterations.
    """

    def is_outlier(col_name: str) -> Column:
        return (
            F.abs(col(col_name) - col("mean")) > num_sigmas * col("std")
        ).eqNullSafe(True)

    counts = _count_series_values(raw)
    has_outliers = is_outlier("low") | is_outlier("high")
    is_inlier = col("value").between(col("low"), col("high")) & ~is_outlier("value")
    inliers, results = _with_medians(counts), []
    for iteration in range(max_iterations + 1):
        moments, metrics = materialize_with_metrics(
            _compute_mean_and_std(inliers), unsettled=count_if(has_outliers)
        )
        final_stats = (
            moments if iteration == max_iterations else moments.filter(~has_outliers)
        )
        results.append(final_stats.withColumn("rounds", lit(iteration)))
        if not metrics.unsettled:
            break
        bounds = moments.filter(has_outliers)
        inliers = join_lookup(
            counts, bounds, _SERIES_KEYS, "value", size=metrics.unsettled
        ).filter(is_inlier)
    return (
        reduce(DataFrame.unionByName, results)
        .select(*_SERIES_KEYS, "readings", "rounds", "kept", "mean", "std")
        .withColumnsRenamed({"mean": "baseline_mean", "std": "baseline_std"})
    )


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that are outliers for their vessel, batch state and sensor.

    Returns one row per reading and sensor. Medians are used because fault codes would skew a mean.
    """
    return find_outliers(read_table(spark, data_dir, "pan_raw"))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's sigma-clipped mean and standard deviation as a basis for alarm limits.

    Returns one row per vessel, batch state and sensor, with the number of iterations that removed
    values.
    """
    return compute_clipped_baselines(read_table(spark, data_dir, "pan_raw"))
