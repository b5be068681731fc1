"""Expressions for validating and aggregating sensor measurements."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnan,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    when,
)

from panhouse.functions.columns import ColumnOrName, as_column, alias_columns
from panhouse.schemas import MEASURES

# Measurement range of each instrument, with inclusive bounds.
INSTRUMENT_RANGES = {
    "temperatura": (0.0, 150.0),
    "pressao_vacuo": (-1.0, 0.2),
    "brix": (0.0, 100.0),
    "nivel": (0.0, 100.0),
    "vazao_vapor": (0.0, 50.0),
    "vazao_alimentacao": (0.0, 160.0),
    "pureza": (0.0, 100.0),
    "condensado": (0.0, 50.0),
}


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(F.abs(value) < math.inf, as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return when(~isnan(value), as_column(value))


def is_plausible(sensor: str) -> Column:
    """Check whether the sensor value is within its instrument's range."""
    return col(sensor).between(*INSTRUMENT_RANGES[sensor])


def plausible_or_null(sensor: str) -> Column:
    """Return the sensor value, or null if it is outside its instrument's range."""
    return when(is_plausible(sensor), col(sensor))


def finite_mean(value: ColumnOrName) -> Column:
    """Compute the mean of a group's finite values, or null if there are none."""
    return avg(finite(value))


def sample_deviation(value: Column) -> Column:
    """Compute the sample standard deviation: exactly 0 for equal values, null for a single value."""
    has_variance = F.min(value) < F.max(value)
    return when(has_variance, stddev_samp(value)).when(count(value) > 1, 0.0)


def unpivot_sensors(
    build_columns: Callable[[str], Mapping[str, Column]], only_if: Column | None = None
) -> Column:
    """Unpivot to one row per sensor, with its name in `sensor` and columns from `build_columns`.

    Input rows that do not satisfy `only_if` produce no output rows.
    """
    structs = [
        struct(lit(name).alias("sensor"), *alias_columns(build_columns(name)))
        for name in MEASURES
    ]
    return inline(
        array(*structs) if only_if is None else when(only_if, array(*structs))
    )
