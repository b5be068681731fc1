"""Batch cycle reports: phases, state transitions, batch summaries and brix curves."""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from panhouse.functions.clock import micros_between, period_of_micros, seconds_between
from panhouse.functions.columns import alias_columns
from panhouse.functions.measures import finite, is_finite
from panhouse.functions.plant import IDLE, WASHING, has_known_state
from panhouse.operators.batches import get_complete_batch_readings, find_batches
from panhouse.operators.percentiles import exact_percentiles
from panhouse.operators.runs import RunRule, find_runs
from panhouse.operators.sequences import (
    highest,
    last_value_fold,
    with_running_aggregates,
    total,
)
from panhouse.schemas import BLOCK, STATE, TIME
from panhouse.sources.dataset import read_table, read_tables
from panhouse.sources.scratch import materialize

CURVE_STEP = timedelta(minutes=10)

_PHASE_RULE = RunRule(
    [BLOCK], [STATE], lambda earlier, later: earlier[STATE] == later[STATE]
)
_BATCH_ORDER = ["started_at", "first_id"]


def _percentile_band(prefix: str) -> dict[str, float]:
    return {f"{prefix}_p10": 0.1, f"{prefix}_p50": 0.5, f"{prefix}_p90": 0.9}


def find_phases(raw: DataFrame) -> DataFrame:
    """Find contiguous runs of one batch state. Unknown codes count as states; nulls are skipped."""
    return find_runs(raw.where(isnotnull(STATE)), _PHASE_RULE)


def describe_phases(phases: DataFrame) -> DataFrame:
    """Return each phase with its next state, if any, and its duration up to that transition."""
    first_reading = col("first")
    last_reading = col("last")
    next_reading = col("next")
    return phases.select(
        first_reading["id"].alias("first_id"),
        BLOCK,
        first_reading[STATE].alias(STATE),
        first_reading[TIME].alias("started_at"),
        last_reading[TIME].alias("ended_at"),
        "readings",
        next_reading[STATE].alias("next_state"),
        seconds_between(
            first_reading[TIME], coalesce(next_reading[TIME], last_reading[TIME])
        ).alias("duration_s"),
    )


def compute_duration_percentiles(
    phases: DataFrame, poll_blocks: DataFrame
) -> DataFrame:
    """Compute the p10, p50 and p90 phase duration in minutes per grade and state.

    Only phases that transitioned to the cycle's next state count; the others were interrupted.
    """
    group_keys = ["grade", STATE]
    expected_next_state = when(col(STATE) == WASHING, IDLE).when(
        has_known_state(), col(STATE) + 1
    )
    counts = materialize(
        describe_phases(phases)
        .where(col("next_state") == expected_next_state)
        .join(poll_blocks.where(isnotnull("grade")), BLOCK)
        .groupBy(*group_keys, (col("duration_s") / 60).alias("value"))
        .agg(count("*").alias("weight"))
    )
    return exact_percentiles(
        counts, group_keys, _percentile_band("minutes")
    ).withColumnRenamed("size", "phases")


def count_transitions(phases: DataFrame) -> DataFrame:
    """Count state transitions per block, with each one's share of exits from its source state."""
    total_exits = F.sum("transitions").over(Window.partitionBy(BLOCK, "from_state"))
    state_cols = [
        col("first")[STATE].alias("from_state"),
        col("next")[STATE].alias("to_state"),
    ]
    return (
        phases.where(isnotnull("next"))
        .groupBy(BLOCK, *state_cols)
        .agg(count("*").alias("transitions"), F.max(col("next")[TIME]).alias("last_at"))
        .withColumn("share", col("transitions") / total_exits)
        .select(BLOCK, "from_state", "to_state", "transitions", "share", "last_at")
    )


def describe_batches(raw: DataFrame) -> DataFrame:
    """Return each batch's number, span, final brix, mean purity and steam flow, and turnaround."""
    mean_cols = ("pureza", "vazao_vapor")
    sums = {f"{name}_sum": total(finite(name)) for name in mean_cols}
    counts = {f"{name}_count": total(is_finite(name).cast("int")) for name in mean_cols}
    means = {
        f"{name}_mean": try_divide(f"{name}_sum", f"{name}_count") for name in mean_cols
    }
    batches = materialize(
        find_batches(
            raw, final_brix=last_value_fold(finite("brix")), **sums, **counts
        ).select(
            BLOCK,
            col("first.id").alias("first_id"),
            col("first")[TIME].alias("started_at"),
            col("last")[TIME].alias("ended_at"),
            "is_complete",
            "readings",
            "final_brix",
            *alias_columns(means),
        )
    )
    preceding_aggs = {"earlier": total(lit(1)), "previous_end": highest("ended_at")}
    return with_running_aggregates(
        batches, [BLOCK], _BATCH_ORDER, before=preceding_aggs
    ).select(
        BLOCK,
        (col("earlier") + 1).alias("batch_no"),
        *batches.drop(BLOCK, "first_id").columns,
        seconds_between("previous_end", "started_at").alias("turnaround_s"),
    )


def build_curve_points(raw: DataFrame, step: timedelta = CURVE_STEP) -> DataFrame:
    """Compute each complete batch's mean brix (`value`) per time step since its first reading."""
    started_at = col("first")[TIME]
    step_no = period_of_micros(micros_between(started_at, TIME), step).cast("int")
    return (
        get_complete_batch_readings(raw, ["brix"])
        .where(is_finite("brix"))
        .withColumns(
            {"first_id": col("first.id"), "started_at": started_at, "step_no": step_no}
        )
        .groupBy(BLOCK, *_BATCH_ORDER, "step_no")
        .agg(avg("brix").alias("value"))
    )


def compute_curve_percentiles(points: DataFrame, poll_blocks: DataFrame) -> DataFrame:
    """Compute the p10, p50 and p90 brix across batches per grade and time step."""
    group_keys = ["grade", "step_no"]
    points_with_grade = points.join(poll_blocks.where(isnotnull("grade")), BLOCK)
    counts = materialize(
        points_with_grade.groupBy(*group_keys, "value").agg(count("*").alias("weight"))
    )
    return exact_percentiles(
        counts, group_keys, _percentile_band("brix")
    ).withColumnRenamed("size", "batches")


def dtw_distance(left: Column, right: Column) -> Column:
    """Compute the dynamic time warping distance between two non-empty arrays, using L1 cost."""

    def compute_distance(left_curve: np.ndarray, right_curve: np.ndarray) -> float:
        costs = np.cumsum(np.abs(right_curve - left_curve[0]))
        for point in left_curve[1:]:
            abs_diffs = np.abs(right_curve - point)
            prefix_sums = np.cumsum(abs_diffs)
            entry_costs = abs_diffs + np.minimum(
                costs, np.concatenate([[np.inf], costs[:-1]])
            )
            # A warping path enters this cost matrix row at some column, then moves horizontally.
            costs = prefix_sums + np.minimum.accumulate(entry_costs - prefix_sums)
        return costs[-1]

    @pandas_udf("double")
    def dtw_udf(left_curves: pd.Series, right_curves: pd.Series) -> pd.Series:
        return pd.Series(map(compute_distance, left_curves, right_curves), dtype=float)

    return dtw_udf(left, right)


def compare_with_previous_batch(points: DataFrame) -> DataFrame:
    """Compare each batch's curve with its vessel's previous one, using DTW to factor out speed."""
    # The collected array holds one point per time step, regardless of the number of readings.
    sorted_points = sort_array(collect_list(struct("step_no", "value")))
    curves = materialize(
        points.groupBy(BLOCK, *_BATCH_ORDER).agg(sorted_points["value"].alias("curve"))
    )
    preceding_aggs = {"previous": last_value_fold(struct("first_id", "curve"))}
    pairs = with_running_aggregates(
        curves, [BLOCK], _BATCH_ORDER, before=preceding_aggs
    ).where(isnotnull("previous"))
    return pairs.select(
        "first_id",
        BLOCK,
        "started_at",
        col("previous.first_id").alias("previous_first_id"),
        size("curve").alias("points"),
        dtw_distance(col("curve"), col("previous.curve")).alias("distance"),
    )


def state_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vessel's readings into phases: contiguous runs of one batch state.

    Returns one row per phase, which is enough to plot a vessel's timeline.
    """
    return describe_phases(find_phases(read_table(spark, data_dir, "pan_raw")))


def phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duration percentiles for each grade and phase of the cycle."""
    raw, poll_blocks = read_tables(spark, data_dir, "pan_raw", "poll_blocks")
    return compute_duration_percentiles(find_phases(raw), poll_blocks)


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vessel's batch state transitions, which reveal skipped phases.

    Returns one row per vessel and pair of states.
    """
    return count_transitions(find_phases(read_table(spark, data_dir, "pan_raw")))


def batch_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the telemetry into boiling batches, the unit used to evaluate production.

    Returns one row per batch, complete or not, with its span, final brix, purity and steam flow.
    """
    return describe_batches(read_table(spark, data_dir, "pan_raw"))


def batch_reference_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each grade's median brix curve, with a p10-p90 band for evaluating running batches.

    Returns one row per grade and ten-minute step of batch time.
    """
    raw, poll_blocks = read_tables(spark, data_dir, "pan_raw", "poll_blocks")
    return compute_curve_percentiles(build_curve_points(raw), poll_blocks)


def batch_shape_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the DTW distance between each batch's brix curve and the previous one.

    Returns one row per complete batch, excluding each vessel's first. A batch that was only slower
    scores low; one that was boiled differently scores high.
    """
    return compare_with_previous_batch(
        build_curve_points(read_table(spark, data_dir, "pan_raw"))
    )
