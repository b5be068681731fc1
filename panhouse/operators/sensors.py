"""Reshape between wide (one column per sensor) and long (one row per sensor) formats."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, lit, posexplode, when

from panhouse.functions.measures import finite, unpivot_sensors
from panhouse.schemas import MEASURES


def aggregate_per_sensor(
    readings: DataFrame,
    keys: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per group and `sensor`, with the aggregates from `build_aggs(sensor)`.

    The sensors are aggregated in wide format and then unpivoted, so each reading is hashed
    once rather than eight times.
    """
    aggregates = {sensor: build_aggs(sensor) for sensor in MEASURES}
    wide = readings.groupBy(*keys).agg(
        *(
            aggregate.alias(f"{sensor}_{name}")
            for sensor in MEASURES
            for name, aggregate in aggregates[sensor].items()
        )
    )
    unpivoted = unpivot_sensors(
        lambda s: {name: col(f"{s}_{name}") for name in aggregates[s]}
    )
    return wide.select(*keys, unpivoted)


def pivot_by_sensor(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pivot one row per key and `sensor` into one row per key, with SENSOR_COLUMN columns."""
    return df.groupBy(*keys).agg(
        *(
            F.max(when(col("sensor") == sensor, col(column))).alias(
                f"{sensor}_{column}"
            )
            for sensor in MEASURES
            for column in columns
        )
    )


def value_counts(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences (`weight`) of each finite `value` per group and `sensor`.

    Instruments have limited resolution, so the result is much smaller than the input.
    """
    values = posexplode(array(*map(finite, MEASURES))).alias("sensor", "value")
    return (
        readings.select(*keys, values)
        .filter(isnotnull("value"))
        .groupBy(*keys, "sensor", "value")
        .agg(count("*").alias("weight"))
        .withColumn("sensor", lit(list(MEASURES))[col("sensor")])
    )
