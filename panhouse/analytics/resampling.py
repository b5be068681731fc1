"""Resampling of irregularly polled readings: a regular grid, hourly means and hourly OHLC."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    sequence,
    struct,
    when,
)

from panhouse.functions.clock import (
    HOUR,
    SECOND,
    epoch_micros,
    floor_time,
    is_within,
    to_micros,
    period_of_micros,
    period_start,
)
from panhouse.functions.measures import finite, is_finite
from panhouse.functions.plant import MAX_SILENCE
from panhouse.operators.sensors import aggregate_per_sensor
from panhouse.operators.timeline import with_hold_duration
from panhouse.schemas import BLOCK, READING_ORDER, TIME
from panhouse.sources.dataset import read_table

GRID_MEASURES = ("temperatura", "pressao_vacuo", "brix", "nivel")


def forward_fill_to_grid(
    raw: DataFrame,
    measures: Sequence[str] = GRID_MEASURES,
    step: timedelta = timedelta(minutes=5),
    max_age: timedelta = MAX_SILENCE,
) -> DataFrame:
    """Forward-fill each block's latest finite values onto a regular grid, for up to `max_age`.

    Grid times without a recent reading are omitted. Only the latest values in each step can be
    selected, so readings are pre-aggregated per step before filling.
    """
    next_tick = period_of_micros(epoch_micros(TIME) - 1, step) + 1
    latest = [
        F.max(when(is_finite(m), struct(*READING_ORDER, m))).alias(m) for m in measures
    ]
    fill_ticks = sequence(col("tick"), col("tick") + max_age // step)

    def is_fresh(timestamp: Column) -> Column:
        return is_within(timestamp, "grid_time", max_age)

    return (
        raw.groupBy(BLOCK, next_tick.alias("tick"))
        .agg(F.max(TIME).alias("last_seen"), *latest)
        .withColumn("tick", explode(fill_ticks))
        .withColumn("grid_time", period_start("tick", step))
        .filter(is_fresh(col("last_seen")))
        .groupBy(BLOCK, "grid_time")
        .agg(
            F.max("last_seen").alias("last_seen"),
            *(
                F.max(when(is_fresh(col(m)[TIME]), col(m)))[m].alias(m)
                for m in measures
            ),
        )
    )


def compute_time_weighted_means(raw: DataFrame) -> DataFrame:
    """Compute hourly means per block and sensor, weighting each value by its hold duration.

    Hold intervals are split at hour boundaries, and each segment counts towards its own hour.
    """
    start = col("start")
    end = col("start") + col("hold")
    hours = sequence(period_of_micros(start, HOUR), period_of_micros(end - 1, HOUR))
    hour_start = col("hour") * to_micros(HOUR)
    segments = (
        with_hold_duration(raw)
        .filter(col("hold") > 0)
        .withColumn("start", epoch_micros(TIME))
        .withColumn("hour", explode(hours))
        .withColumn(
            "length",
            least(end, hour_start + to_micros(HOUR)) - greatest(start, hour_start),
        )
    )

    def build_weighted_sums(sensor: str) -> dict[str, Column]:
        duration = when(is_finite(sensor), col("length"))
        return {"covered": F.sum(duration), "area": F.sum(duration * col(sensor))}

    hourly = aggregate_per_sensor(segments, [BLOCK, "hour"], build_weighted_sums)
    return hourly.filter(col("covered") > 0).select(
        BLOCK,
        period_start("hour", HOUR).alias("hour_start"),
        "sensor",
        (col("covered") / to_micros(SECOND)).alias("covered_s"),
        (col("area") / col("covered")).alias("weighted_mean"),
    )


def compute_hourly_ohlc(raw: DataFrame) -> DataFrame:
    """Compute the first, last, minimum and maximum finite value per block, sensor and hour."""

    def build_ohlc_aggs(sensor: str) -> dict[str, Column]:
        def struct_if_finite(*fields: Column | str) -> Column:
            return when(is_finite(sensor), struct(*fields))

        return {
            "readings": count(finite(sensor)),
            "opening": F.min(struct_if_finite(*READING_ORDER, sensor))[sensor],
            "closing": F.max(struct_if_finite(*READING_ORDER, sensor))[sensor],
            "lowest": F.min(finite(sensor)),
            "lowest_at": F.min(struct_if_finite(sensor, TIME))[TIME],
            "highest": F.max(finite(sensor)),
            "highest_at": F.min(struct_if_finite(-col(sensor), TIME))[TIME],
        }

    readings = raw.withColumn("hour_start", floor_time(TIME, HOUR))
    ohlc = aggregate_per_sensor(readings, [BLOCK, "hour_start"], build_ohlc_aggs)
    key = [BLOCK, "sensor", "hour_start"]
    return ohlc.filter(col("readings") > 0).select(*key, *ohlc.drop(*key).columns)


def resample_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all vessels to a five-minute grid so they can be compared at the same timestamps.

    Values are forward-filled for at most 30 minutes and never backfilled.
    """
    return forward_fill_to_grid(read_table(spark, data_dir, "pan_raw"))


def time_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-weighted hourly means, which are not biased by irregular polling or retries.

    The result has one row per vessel, hour and sensor, with its coverage in seconds.
    """
    return compute_time_weighted_means(read_table(spark, data_dir, "pan_raw"))


def trend_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample readings to four points per hour (OHLC), preserving spikes for trend charts."""
    return compute_hourly_ohlc(read_table(spark, data_dir, "pan_raw"))
