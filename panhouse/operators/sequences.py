"""Order-dependent calculations that avoid processing a whole series in one task.

A plant has few vessels and many readings, so `Window.partitionBy(vessel)` would leave most of a
cluster idle and bottleneck on the busiest vessel. Instead, rows are range-partitioned into slices
of roughly equal size. Windows run within each slice, and state is carried across slices in one
summary row per series and slice. Slice boundaries are sampled from the data and may split rows
with the same timestamp, so no vessel, hour or timestamp can cause skew.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from panhouse.functions.columns import ColumnOrName, as_column, alias_columns
from panhouse.sources.scratch import materialize

SLICE = "_slice"

ROWS_PER_SLICE = 1_000_000
SLICES_PER_CORE = 8
MAX_SLICES = 1 << 15
_SAMPLES_PER_SLICE = 20
_SEARCH_BINS = 4096


@dataclass(frozen=True)
class Fold:
    """An aggregate that can be computed by merging partial results. Ignores nulls."""

    value: Column
    reduce: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    positional: bool = False

    def only(self, condition: Column) -> "Fold":
        """Return a copy of this fold that aggregates only the rows matching the condition."""
        return replace(self, value=when(condition, self.value))

    def aggregate(
        self, value: Column, position: Column, selector: Callable = max_by
    ) -> Column:
        """Build a `groupBy` aggregate. Rows are unordered, so positional folds use `position`."""
        if self.positional:
            return selector(value, when(value.isNotNull(), position))
        return self.reduce(value)


def total(value: ColumnOrName) -> Fold:
    """Return a fold for the sum of the values, or 0 if there are none."""
    return Fold(as_column(value), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def lowest(value: ColumnOrName) -> Fold:
    """Return a fold for the minimum value."""
    return Fold(as_column(value), F.min, least)


def highest(value: ColumnOrName) -> Fold:
    """Return a fold for the maximum value."""
    return Fold(as_column(value), F.max, greatest)


def last_value_fold(value: ColumnOrName) -> Fold:
    """Return a fold for the non-null value nearest to the current row, or the last one in a run."""
    return Fold(
        as_column(value), partial(last, ignorenulls=True), coalesce, positional=True
    )


def with_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a slice id that is non-decreasing in `order`, unless the column already exists.

    Slice boundaries are quantiles of a bounded sample. They affect only load balancing, never
    results, and are embedded as literals so they stay stable across task retries.
    """
    if SLICE in rows.columns:
        return rows
    sort_keys = rows.select(*order)
    count = max(sort_keys.count(), 1)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_slices = min(
        max(count / ROWS_PER_SLICE, cores * SLICES_PER_CORE), count, MAX_SLICES
    )
    sample = sort_keys.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / count), seed=0
    ).collect()
    sample.sort(key=lambda row: [(value is not None, value) for value in row])

    # Binary search with one projection per step, to stay within whole-stage codegen.
    sliced = rows.withColumns({"_position": struct(*order), SLICE: lit(0)})
    bounds_type = f"array<{sort_keys.schema.simpleString()}>"
    for step in range(math.ceil(math.log2(num_slices)) if sample else 0):
        bounds = [
            sample[(2 * node + 1) * len(sample) >> step + 1]
            for node in range(1 << step)
        ]
        bounds_json = json.dumps([bound.asDict() for bound in bounds], default=str)
        is_upper = (
            col("_position") >= from_json(lit(bounds_json), bounds_type)[col(SLICE)]
        )
        sliced = sliced.withColumn(
            SLICE, col(SLICE) * 2 + when(is_upper, 1).otherwise(0)
        )
    return sliced.drop("_position")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, Fold] | None = None,
    after: Mapping[str, Fold] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running aggregates over the rows strictly before or after each row in its series.

    `keys` identify the series and `order` must be unique within it. The rows are shuffled once,
    into `num_partitions` partitions if given and the session default otherwise.
    """
    sliced = with_slices(rows, order)
    position = struct(*order)
    slice_aggs = {}
    carry_cols = {}
    local_cols = {}
    result_cols = {}
    for folds, direction, selector in ((before, asc, max_by), (after, desc, min_by)):
        preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        slice_window = preceding_frame.partitionBy(*keys, SLICE).orderBy(
            *map(direction, order)
        )
        series_window = preceding_frame.partitionBy(*keys).orderBy(direction(SLICE))
        for name, fold in (folds or {}).items():
            local_name = f"_near_{name}"
            carry_name = f"_far_{name}"
            slice_aggs[carry_name] = fold.aggregate(fold.value, position, selector)
            carry_cols[carry_name] = fold.reduce(col(carry_name)).over(series_window)
            local_cols[local_name] = fold.reduce(fold.value).over(slice_window)
            result_cols[name] = fold.combine(col(local_name), col(carry_name))
    carry_df = (
        sliced.groupBy(*keys, SLICE)
        .agg(*alias_columns(slice_aggs))
        .withColumns(carry_cols)
    )
    partitioned = (
        sliced.repartition(num_partitions, *keys, SLICE) if num_partitions else sliced
    )
    joined = partitioned.withColumns(local_cols).join(carry_df, [*keys, SLICE], "left")
    return joined.select(*rows.columns, *alias_columns(result_cols))


def select_with_neighbours(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], condition: Column
) -> DataFrame:
    """Materialize the rows matching `condition`, their adjacent rows and the slice boundary rows.

    When few rows match, a later `with_running_aggregates` finds the same neighbours at a fraction
    of the cost. Boundary rows are always kept because their neighbours may be in another slice.
    """
    window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    prev_match, next_match = (
        fn(condition, default=True).over(window) for fn in (lag, lead)
    )
    flagged = with_slices(rows, order).withColumn(
        "_kept", condition | prev_match | next_match
    )
    return materialize(flagged.filter("_kept").drop("_kept"))


def with_row_numbers(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number sorted by `order`, which must be unique."""
    counted = with_running_aggregates(rows, [], order, before={name: total(lit(1))})
    return counted.withColumn(name, col(name) + 1)


def nth_lowest(rows: DataFrame, column: str, rank: int | None) -> int | None:
    """Return the `rank`-th lowest value of an integer column without sorting the rows.

    Returns the maximum if `rank` is None or exceeds the row count, and None for empty input. Each
    pass builds a fixed-size histogram and narrows the search to the bin containing the rank.
    """
    value = col(column)
    stats = (F.count(value), F.min(value), F.max(value))
    count, low, high = rows.agg(*stats).first()
    while rank is not None and rank < count and low < high:
        width = (high - low) // _SEARCH_BINS + 1
        bins = rows.filter(value.between(low, high)).groupBy(
            expr(f"{column} div {width}")
        )
        for _, count, low, high in sorted(bins.agg(*stats).collect()):
            if rank <= count:
                break
            rank -= count
    return high
