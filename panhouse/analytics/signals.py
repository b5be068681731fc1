"""Signal processing for a single measure: interpolation, rolling statistics and smoothing."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    count_if,
    desc,
    exp,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from panhouse.functions.clock import (
    epoch_micros,
    to_micros,
    micros_between,
    period_of_micros,
)
from panhouse.functions.measures import is_finite, is_plausible
from panhouse.functions.plant import MAX_SILENCE
from panhouse.operators.lookups import join_lookup
from panhouse.operators.sequences import (
    ROWS_PER_SLICE,
    SLICE,
    select_with_neighbours,
    highest,
    lowest,
    last_value_fold,
    with_running_aggregates,
    total,
    with_slices,
)
from panhouse.schemas import BLOCK, READING_ORDER, TIME
from panhouse.sources.dataset import read_table
from panhouse.sources.scratch import materialize_with_metrics

# Rolling window event roles (entry, query, exit), in their sort order for equal timestamps.
_ENTERS, _ASKS, _LEAVES = range(3)
# Readings in a chunk's last period are also replicated to the next chunk.
_PERIODS_PER_CHUNK = 16
# Each reading's three events are sorted in both directions, which takes nearly 1 KB.
READINGS_PER_TASK = 100_000

# Time constants per smoothing period. exp() of this value is well within the range of a double,
# and the weight of anything older is below double precision.
_TIME_CONSTANTS_PER_PERIOD = 144


def interpolate(
    raw: DataFrame, measure: str, max_gap: timedelta = MAX_SILENCE
) -> DataFrame:
    """Linearly interpolate each null or non-finite value from its nearest finite neighbours.

    Only the readings that need filling are returned, with their neighbours' ids. The filled value
    is null if a neighbour is missing or the neighbours are more than `max_gap` apart.
    """
    last_valid = last_value_fold(
        when(is_finite(measure), struct(*READING_ORDER, measure))
    )
    is_missing = ~is_finite(measure)
    gap_rows = select_with_neighbours(
        raw.select("id", BLOCK, TIME, measure), [BLOCK], READING_ORDER, is_missing
    )
    with_neighbours = with_running_aggregates(
        gap_rows,
        [BLOCK],
        READING_ORDER,
        before={"left": last_valid},
        after={"right": last_valid},
    )
    left, right = col("left"), col("right")
    gap_micros = micros_between(left[TIME], right[TIME])
    fraction = zeroifnull(try_divide(micros_between(left[TIME], TIME), gap_micros))
    interpolated = left[measure] + fraction * (right[measure] - left[measure])
    filled = when(fraction == 1, right[measure]).otherwise(interpolated)
    return with_neighbours.filter(is_missing).select(
        "id",
        BLOCK,
        TIME,
        left["id"].alias("before_id"),
        right["id"].alias("after_id"),
        when(gap_micros <= to_micros(max_gap), filled).alias(f"{measure}_filled"),
    )


def _explode_window_roles(
    readings: DataFrame, measure: str, span: timedelta
) -> DataFrame:
    """Explode readings into the entry, query and exit events that fall within their chunk.

    Each event has a `role`, a time in epoch microseconds (`moment`) and a `period`.
    """
    role = col("role")
    event_time = epoch_micros(TIME) + when(role == _LEAVES, to_micros(span)).otherwise(
        0
    )
    return (
        readings.withColumn("role", explode(lit([_ENTERS, _ASKS, _LEAVES])))
        .filter((role == _ASKS) | is_finite(measure))
        .withColumns({"moment": event_time, "value": when(role != _ASKS, col(measure))})
        .filter(
            period_of_micros(col("moment"), span * _PERIODS_PER_CHUNK) == col(SLICE)
        )
        .withColumn("period", period_of_micros(col("moment"), span))
        .select("id", BLOCK, TIME, SLICE, "period", "moment", "role", "value")
    )


def compute_rolling_statistics(
    raw: DataFrame, measure: str, span: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute the block's count, mean, min and max over the trailing `span` at each reading.

    A sliding frame would rescan the whole window for every reading. Instead, time is bucketed into
    periods of length `span`. A value enters the window at its own timestamp and exits one span
    later, in the next period. Every value in a reading's window either entered earlier in that
    reading's period or exits later in it, so two running aggregates suffice at any polling rate.

    Each block's readings are shuffled once, in chunks of several periods, and only then exploded
    into events. Skewed chunks that are too large for one task are split into slices instead. The
    partition count is based on row count, because sizing by shuffle bytes would give each task far
    too many rows to sort.
    """
    chunk_ids = [
        period_of_micros(epoch_micros(TIME) + offset, span * _PERIODS_PER_CHUNK)
        for offset in (0, to_micros(span))
    ]
    readings = raw.select(
        "id",
        BLOCK,
        TIME,
        measure,
        explode(array_distinct(array(*chunk_ids))).alias(SLICE),
    )
    is_skewed = col("count") > ROWS_PER_SLICE
    chunk_sizes, metrics = materialize_with_metrics(
        readings.groupBy(BLOCK, SLICE).count(),
        stretches=count_if(is_skewed),
        in_crowded=F.sum(when(is_skewed, col("count"))),
        in_others=F.sum(when(~is_skewed, col("count"))),
    )
    role = col("role")
    order = ["moment", "role", "id"]
    folds = {
        "count": total((role != _ASKS).cast("int")),
        "sum": total("value"),
        "min": lowest("value"),
        "max": highest("value"),
    }
    entry_folds = {
        f"new_{name}": fold.only(role == _ENTERS) for name, fold in folds.items()
    }
    exit_folds = {
        f"old_{name}": fold.only(role == _LEAVES) for name, fold in folds.items()
    }

    def get_num_partitions(row_count: int | None) -> int:
        parallelism = raw.sparkSession.sparkContext.defaultParallelism
        return max(parallelism, math.ceil((row_count or 0) / READINGS_PER_TASK))

    def aggregate_unskewed_chunks(df: DataFrame) -> DataFrame:
        period_window = Window.partitionBy(BLOCK, SLICE, "period")
        preceding_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
        running_aggs = {
            name: fold.reduce(fold.value).over(
                preceding_window.orderBy(*map(direction, order))
            )
            for role_folds, direction in ((entry_folds, asc), (exit_folds, desc))
            for name, fold in role_folds.items()
        }
        repartitioned = df.repartition(
            get_num_partitions(metrics.in_others), BLOCK, SLICE
        )
        return (
            _explode_window_roles(repartitioned, measure, span)
            .withColumns(running_aggs)
            .drop(SLICE)
        )

    if metrics.stretches:
        skewed_chunks = chunk_sizes.filter(is_skewed)
        readings = join_lookup(
            readings, skewed_chunks, [BLOCK, SLICE], "id", "left", metrics.stretches
        )
        events = _explode_window_roles(
            readings.filter(isnotnull("count")), measure, span
        ).drop(SLICE)
        num_partitions = get_num_partitions(metrics.in_crowded)
        skewed_stats = with_running_aggregates(
            events, [BLOCK, "period"], order, entry_folds, exit_folds, num_partitions
        )
        stats = aggregate_unskewed_chunks(readings.filter(isnull("count"))).unionByName(
            skewed_stats
        )
    else:
        stats = aggregate_unskewed_chunks(readings)
    rolling = {
        n: fold.combine(col(f"new_{n}"), col(f"old_{n}")) for n, fold in folds.items()
    }
    return stats.filter(role == _ASKS).select(
        "id",
        BLOCK,
        TIME,
        rolling["count"].alias(f"{measure}_count"),
        try_divide(rolling["sum"], rolling["count"]).alias(f"{measure}_mean"),
        rolling["min"].alias(f"{measure}_min"),
        rolling["max"].alias(f"{measure}_max"),
    )


def smooth_exponentially(
    raw: DataFrame, measure: str, time_constant: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute a time-decayed exponential moving average of each block's plausible values.

    The average trails the current value by the sum of all deltas so far, each decayed by the time
    since the reading that preceded it. Scaling these terms to the start of a period turns the
    recurrence into a cumulative sum, so no row depends on the previous row's result.
    """
    period = time_constant * _TIME_CONSTANTS_PER_PERIOD
    value = col(measure)
    event_time = col("moment")
    segment_key = [BLOCK, SLICE, "period"]
    readings = (
        with_slices(raw.filter(is_plausible(measure)), READING_ORDER)
        .select("id", BLOCK, TIME, measure, SLICE, epoch_micros(TIME).alias("moment"))
        .withColumn("period", period_of_micros(event_time, period))
        # The join below would otherwise add this filter to one side only, preventing shuffle reuse.
        .filter(isnotnull("period"))
    )

    def compute_scale(micros: Column) -> Column:
        return exp(
            (micros - col("period") * to_micros(period)) / to_micros(time_constant)
        )

    segment_window = Window.partitionBy(*segment_key).orderBy(*READING_ORDER)
    scaled_delta = (value - lag(value).over(segment_window)) * compute_scale(
        lag(event_time).over(segment_window)
    )
    deltas = readings.withColumns(
        {"step": scaled_delta, "place": row_number().over(segment_window)}
    )

    block_window = Window.partitionBy(BLOCK).orderBy("period", SLICE)
    boundary_delta = col("opening") - lag("closing").over(block_window)
    segment_sum = zeroifnull("entry") + zeroifnull("inner")
    period_window = Window.partitionBy(BLOCK, "period").orderBy(SLICE)
    prefix_sum = F.sum(segment_sum).over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_period_window = (
        Window.partitionBy(BLOCK).orderBy("period").rangeBetween(-1, -1)
    )
    prev_period_carry = zeroifnull(
        F.sum(segment_sum).over(prev_period_window)
    ) * math.exp(-_TIME_CONSTANTS_PER_PERIOD)
    segment_offsets = (
        deltas.groupBy(*segment_key)
        .agg(
            min_by(value, "place").alias("opening"),
            max_by(value, "place").alias("closing"),
            F.max(event_time).alias("closed_at"),
            F.sum("step").alias("inner"),
        )
        .withColumn(
            "entry", boundary_delta * compute_scale(lag("closed_at").over(block_window))
        )
        .withColumn(
            "carry", prev_period_carry + zeroifnull(prefix_sum) + zeroifnull("entry")
        )
    )
    residual = (col("carry") + zeroifnull("so_far")) / compute_scale(event_time)
    return (
        deltas.withColumn("so_far", F.sum("step").over(segment_window))
        .join(segment_offsets.select(*segment_key, "carry"), segment_key)
        .select("id", BLOCK, TIME, measure, (value - residual).alias("smoothed"))
    )


def interpolate_brix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in the brix series by linear interpolation in time.

    The result has one row per reading without a finite brix, with its finite neighbours' ids.
    """
    return interpolate(read_table(spark, data_dir, "pan_raw"), "brix")


def rolling_brix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its vessel's brix statistics over the trailing 30 minutes."""
    return compute_rolling_statistics(read_table(spark, data_dir, "pan_raw"), "brix")


def smoothed_brix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each vessel's brix with a ten-minute time constant to reduce probe noise."""
    return smooth_exponentially(read_table(spark, data_dir, "pan_raw"), "brix")
