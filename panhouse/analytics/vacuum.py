"""Vacuum leak detection per vessel using a control chart, CUSUM and change point detection.

All three methods use hourly means. A vessel has at most 8,784 of those per year regardless of its
polling rate, so the sequential algorithms can process each vessel within a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, signum, when

from panhouse.functions.clock import HOUR, floor_time
from panhouse.functions.plant import is_boiling
from panhouse.schemas import BLOCK, DOUBLE, INT, TIME, extend_schema
from panhouse.sources.dataset import read_table

# Control chart constant d2: the expected range of two normal samples, in standard deviations.
_D2 = 1.128
_RUN_LENGTH = 8
# Tolerance for floating-point comparisons.
_EPSILON = 1e-9


def compute_hourly_vacuum(raw_df: DataFrame) -> DataFrame:
    """Compute the mean vacuum per block and hour from readings taken while boiling."""
    return (
        raw_df.filter(is_boiling() & col("pressao_vacuo").between(-1, 0))
        .groupBy(BLOCK, floor_time(TIME, HOUR).alias("hour_start"))
        .agg(avg("pressao_vacuo").alias("vacuum_mean"))
    )


def build_control_chart(hourly_df: DataFrame) -> DataFrame:
    """Build an individuals chart, flagging three-sigma outliers and runs of eight on one side."""
    block_window = Window.partitionBy(BLOCK)
    ordered_window = block_window.orderBy("hour_start")
    run_window = ordered_window.rowsBetween(1 - _RUN_LENGTH, 0)
    deviation = col("vacuum_mean") - col("centre")
    sign = when(F.abs(deviation) > _EPSILON, signum(deviation)).otherwise(0.0)
    return (
        hourly_df.withColumn(
            "step", F.abs(col("vacuum_mean") - lag("vacuum_mean").over(ordered_window))
        )
        .withColumn("centre", avg("vacuum_mean").over(block_window))
        .withColumn("sigma", avg("step").over(block_window) / _D2)
        .withColumn(
            "beyond_limits",
            (F.abs(deviation) > 3 * col("sigma") + _EPSILON).eqNullSafe(True),
        )
        .withColumn("long_run", F.abs(F.sum(sign).over(run_window)) == _RUN_LENGTH)
        .drop("step")
    )


def compute_drift_cusum(
    hourly_df: DataFrame, slack: float = 0.005, threshold: float = 0.1
) -> DataFrame:
    """Compute a CUSUM of vacuum loss beyond `slack` that alarms and resets above `threshold`."""

    def compute_block_cusum(table: pa.Table) -> pa.Table:
        table = table.sort_by("hour_start")
        values = table["vacuum_mean"].to_numpy()
        target = values.mean()
        cusums = []
        running_sum = 0.0
        for value in values:
            cusums.append(max(running_sum + value - target - slack, 0.0))
            running_sum = 0.0 if cusums[-1] > threshold else cusums[-1]
        return table.append_column("target", [[target] * len(cusums)]).append_column(
            "cusum", [cusums]
        )

    schema = extend_schema(hourly_df.schema, target=DOUBLE, cusum=DOUBLE)
    cusum_df = hourly_df.groupBy(BLOCK).applyInArrow(compute_block_cusum, schema)
    return cusum_df.withColumn("alarm", col("cusum") > threshold)


def detect_change_points(hourly_df: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Find the constant-mean segments that minimise squared error plus `penalty` per segment.

    Uses PELT (Killick, Fearnhead and Eckley, 2012), an exact search that prunes a candidate start
    once it can no longer be part of the optimal segmentation.
    """

    def assign_segment_numbers(table: pa.Table) -> pa.Table:
        table = table.sort_by("hour_start")
        values = table["vacuum_mean"].to_numpy()
        values = values - values.mean()
        sums, sq_sums = (
            np.concatenate([[0.0], np.cumsum(values**power)]) for power in (1, 2)
        )
        best_cost = np.zeros(len(sums))
        best_start = np.zeros(len(sums), dtype=int)
        starts = np.array([0])
        for end in range(1, len(sums)):
            explained = (sums[end] - sums[starts]) ** 2 / (end - starts)
            costs = best_cost[starts] + (sq_sums[end] - sq_sums[starts] - explained)
            best_cost[end], best_start[end] = (
                costs.min() + penalty,
                starts[costs.argmin()],
            )
            starts = np.append(starts[costs <= best_cost[end]], end)
        is_segment_start = np.zeros(len(values), dtype=bool)
        end = len(values)
        while end:
            end = best_start[end]
            is_segment_start[end] = True
        return table.append_column(
            "segment_no", [is_segment_start.cumsum(dtype=np.int32)]
        )

    schema = extend_schema(hourly_df.schema, segment_no=INT)
    segmented_df = hourly_df.groupBy(BLOCK).applyInArrow(assign_segment_numbers, schema)
    return segmented_df.groupBy(BLOCK, "segment_no").agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        count("*").alias("points"),
        avg("vacuum_mean").alias("vacuum_mean"),
    )


def vacuum_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vessel's hourly vacuum with its control limits and flag rule violations."""
    return build_control_chart(
        compute_hourly_vacuum(read_table(spark, data_dir, "pan_raw"))
    )


def vacuum_drift_cusum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vacuum drift that is too gradual for a control chart to flag.

    Returns one row per vessel and boiling hour, with the CUSUM value and an alarm flag.
    """
    return compute_drift_cusum(
        compute_hourly_vacuum(read_table(spark, data_dir, "pan_raw"))
    )


def vacuum_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each vessel's vacuum history at change points to date leaks and repairs."""
    return detect_change_points(
        compute_hourly_vacuum(read_table(spark, data_dir, "pan_raw"))
    )
