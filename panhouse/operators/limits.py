"""Check sensor values against the alarm limits for their vessel and batch state."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, lit, when

from panhouse.functions.measures import finite, unpivot_sensors, nan_to_null
from panhouse.operators.lookups import join_lookup
from panhouse.operators.sensors import pivot_by_sensor
from panhouse.schemas import BLOCK, MEASURES, STATE, TIME


def with_limits(
    readings: DataFrame, limits: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Join SENSOR_low and SENSOR_high limit columns to the readings. Null means no limit.

    The limits are pivoted to one row per block and state to avoid join fan-out.
    """
    limit_cols = {side: nan_to_null(f"{side}_limit") for side in ("low", "high")}
    limit_cols["listed"] = lit(True)
    pivoted = pivot_by_sensor(
        limits.withColumns(limit_cols), [BLOCK, STATE], list(limit_cols)
    )
    return join_lookup(readings, pivoted, [BLOCK, STATE], spread_by="id", how=how)


def excess(sensor: str) -> Column:
    """Return how far the value is outside its limits: 0 if within them, null if not checked."""
    value = finite(sensor)
    amount = greatest(
        col(f"{sensor}_low") - value, value - col(f"{sensor}_high"), lit(0.0)
    )
    return when(col(f"{sensor}_listed") & value.isNotNull(), amount)


def limit_alarms(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Return one row per reading and sensor that violates a limit. `readings` may be a stream."""

    def build_alarm_columns(sensor: str) -> dict[str, Column]:
        value = finite(sensor)
        low = col(f"{sensor}_low")
        high = col(f"{sensor}_high")
        return {
            "side": when(value < low, "low").when(value > high, "high"),
            "observed": value,
            "limit_value": when(value < low, low).otherwise(high),
        }

    max_excess = greatest(*map(excess, MEASURES))
    return (
        with_limits(readings, limits)
        .select(
            "id",
            BLOCK,
            TIME,
            unpivot_sensors(build_alarm_columns, only_if=max_excess > 0),
        )
        .filter(isnotnull("side"))
        .select("id", "sensor", BLOCK, TIME, "side", "observed", "limit_value")
    )
