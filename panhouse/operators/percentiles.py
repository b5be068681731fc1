"""Compute exact percentiles for arbitrarily large groups.

Spark's built-in `percentile` collects each group's values in one task. This module range-partitions
the values into slices, counts each slice, and sorts only the slices that contain a target rank.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from panhouse.functions.columns import alias_columns
from panhouse.operators.sequences import SLICE, with_slices
from panhouse.sources.scratch import materialize


def _fractional_rank(fraction: float) -> Column:
    return (col("size") - 1) * fraction


def _contains_rank(rank: Column) -> Column:
    """Check whether a zero-based rank is in the range [`through` - `weight`, `through`)."""
    return (rank >= col("through") - col("weight")) & (rank < col("through"))


def _interpolate_percentile(fraction: float) -> Column:
    position = _fractional_rank(fraction)
    lower = F.max(when(_contains_rank(floor(position)), col("value")))
    upper = F.max(when(_contains_rank(ceil(position)), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's `size` and named percentiles, using linear interpolation.

    Each row of `counts` represents `weight` occurrences of a non-null `value`. `counts` is scanned
    several times, so it should be materialized or cheap to recompute.
    """
    sliced = with_slices(counts, ["value"])
    group_window = Window.partitionBy(*keys)
    ranks = [
        round_fn(_fractional_rank(q))
        for q in fractions.values()
        for round_fn in (floor, ceil)
    ]
    target_slices = (
        sliced.groupBy(*keys, SLICE)
        .agg(F.sum("weight").alias("weight"))
        .withColumn("size", F.sum("weight").over(group_window))
        .withColumn("through", F.sum("weight").over(group_window.orderBy(SLICE)))
        .filter(reduce(or_, map(_contains_rank, ranks)))
        .select(*keys, SLICE, "size", (col("through") - col("weight")).alias("below"))
    )
    cumulative_frame = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slice_window = cumulative_frame.partitionBy(*keys, SLICE).orderBy("value")
    percentiles = {
        name: _interpolate_percentile(fraction) for name, fraction in fractions.items()
    }
    return (
        sliced.join(materialize(target_slices), [*keys, SLICE])
        .withColumn("through", col("below") + F.sum("weight").over(slice_window))
        .groupBy(*keys, "size")
        .agg(*alias_columns(percentiles))
    )
