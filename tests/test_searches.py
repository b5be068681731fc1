"""Tests comparing dynamic time warping and change point reports with exhaustive searches."""

import math
from functools import cache
from itertools import pairwise

import numpy as np
import pytest

from panhouse.analytics.batches import batch_shape_distance
from panhouse.analytics.batches_sql import CURVE_POINTS
from panhouse.analytics.vacuum import vacuum_change_points
from panhouse.analytics.vacuum_sql import CONTROL_CHART
from tests.comparison import assert_same_rows, run_sql

PENALTY = 0.005


def compute_min_alignment_cost(curve: list[float], reference: list[float]) -> float:
    @cache
    def cost(i: int, j: int) -> float:
        if min(i, j) < 0:
            return 0.0 if i == j else math.inf
        return abs(curve[i] - reference[j]) + min(
            cost(i - 1, j), cost(i, j - 1), cost(i - 1, j - 1)
        )

    return cost(len(curve) - 1, len(reference) - 1)


def segment_cost(points: np.ndarray) -> float:
    return points.var() * len(points) + PENALTY


def compute_min_segmentation_cost(points: np.ndarray) -> float:
    min_costs = [0.0]
    for end in range(1, len(points) + 1):
        min_costs.append(
            min(
                min_costs[start] + segment_cost(points[start:end])
                for start in range(end)
            )
        )
    return min_costs[-1]


def test_shape_distance_equals_minimum_alignment_cost(spark, data_dir):
    curves_sql = f"""
        SELECT db_number, started_at, first_id, list(value ORDER BY step_no) AS curve
        FROM ({CURVE_POINTS}) GROUP BY ALL ORDER BY ALL"""
    expected = [
        (
            *(batch[name] for name in ("first_id", "db_number", "started_at")),
            previous_batch["first_id"],
            len(batch["curve"]),
            compute_min_alignment_cost(batch["curve"], previous_batch["curve"]),
        )
        for previous_batch, batch in pairwise(run_sql(curves_sql, data_dir).to_pylist())
        if previous_batch["db_number"] == batch["db_number"]
    ]
    assert expected
    assert_same_rows(batch_shape_distance(spark, data_dir).collect(), expected)


def test_change_point_segments_cover_all_hours_at_minimum_cost(spark, data_dir):
    hourly_pdf = run_sql(
        f"FROM ({CONTROL_CHART}) ORDER BY hour_start", data_dir
    ).to_pandas()
    result_pdf = (
        vacuum_change_points(spark, data_dir)
        .toArrow()
        .sort_by("segment_no")
        .to_pandas()
    )
    for block, points in hourly_pdf.groupby("db_number"):
        segments = result_pdf[result_pdf["db_number"] == block]
        ends = segments["points"].cumsum().to_numpy()
        assert ends[-1] == len(points)
        assert list(segments["segment_no"]) == list(range(1, len(ends) + 1))
        assert list(segments["first_hour"]) == list(
            points["hour_start"].iloc[[0, *ends[:-1]]]
        )
        assert list(segments["last_hour"]) == list(points["hour_start"].iloc[ends - 1])

        levels = points["vacuum_mean"].to_numpy()
        segment_levels = np.split(levels, ends[:-1])
        assert list(segments["vacuum_mean"]) == pytest.approx(
            [segment.mean() for segment in segment_levels]
        )
        assert sum(map(segment_cost, segment_levels)) == pytest.approx(
            compute_min_segmentation_cost(levels), abs=1e-9
        )
