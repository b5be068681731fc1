"""Tests comparing approximate aggregations and samples with exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, lit

from panhouse.analytics import sketches
from panhouse.analytics.common_sql import FINITE_VALUES
from panhouse.functions.clock import SECOND, period_start
from panhouse.schemas import BLOCK, CURATED, TIME
from tests.comparison import run_sql
from tests.rows import curated_row, table, values


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    key = "fluxo, estado_batelada, sensor"
    exact = run_sql(
        f"SELECT {key}, list(value) FROM ({FINITE_VALUES}) GROUP BY ALL", data_dir
    )
    groups = {
        tuple(key): np.sort(observations)
        for *key, observations in map(dict.values, exact.to_pylist())
    }
    actual = sketches.approx_sensor_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.readings for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        for fraction, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            ranks = np.flatnonzero(groups[row[:3]] == estimate) + 1
            assert (
                np.abs(ranks - fraction * row.readings).min()
                <= 0.001 * row.readings + 1
            )


def test_all_frequent_values_are_returned_with_exact_counts(spark, data_dir):
    exact_sql = f"""
        SELECT sensor, value, sum(count(*)) OVER (PARTITION BY sensor)::BIGINT AS readings, count(*)
        FROM ({FINITE_VALUES}) GROUP BY sensor, value QUALIFY count(*) * 200 >= readings"""
    expected = sorted(
        tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()
    )
    result_df = sketches.approx_frequent_values(spark, data_dir)
    assert expected and values(result_df, *result_df.columns) == expected


def test_daily_and_total_reporting_seconds_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT db_number, timestamp_utc::DATE AS data, count(*),
            count(DISTINCT date_trunc('second', timestamp_utc))
        FROM pan_raw GROUP BY db_number, ROLLUP (data)"""
    rows = map(dict.values, run_sql(exact_sql, data_dir).to_pylist())
    expected_counts = {(block, day): counts for block, day, *counts in rows}
    actual = sketches.approx_reporting_seconds(spark, data_dir).collect()
    assert {row[:2] for row in actual} == expected_counts.keys()
    for row in actual:
        readings, seconds = expected_counts[row[:2]]
        assert row[2:] == (readings, pytest.approx(seconds, rel=0.05, abs=2))


def test_daily_sketches_stay_small_and_accurate_at_max_cardinality(spark, tmp_path):
    timestamp_col = period_start(floor(col("id") / 2), SECOND).alias(TIME)
    raw_df = spark.range(3 * 2 * 86_400).select(lit(101).alias(BLOCK), timestamp_col)
    sketches_df = sketches.store_daily_sketches(raw_df, str(tmp_path)).read()
    assert max(map(len, values(sketches_df, "sketch"))) < 17_000
    estimates = values(
        sketches.estimate_reporting_seconds(sketches_df), "seconds_estimate"
    )
    assert estimates == pytest.approx([86_400] * 3 + [3 * 86_400], rel=0.03)


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    rows = [curated_row(row_id, cozedor=row_id % 50) for row_id in range(5000)]
    curated_df = table(spark, CURATED, [*rows, curated_row(-1, turno="a")])
    sample_pdf = sketches.sample_strata(curated_df).toPandas()
    assert sorted(sample_pdf.groupby(["turno", "cozedor"]).size()) == [1] + [20] * 50
    assert sample_pdf["weight"].sum() == 5001
    bin_counts, _ = np.histogram(sample_pdf["id_raw"], bins=5)
    assert bin_counts == pytest.approx([200] * 5, abs=45)

    reordered_df = curated_df.repartition(5, "cozedor").sortWithinPartitions(desc("id"))
    assert values(sketches.sample_strata(reordered_df), "id_raw") == sorted(
        sample_pdf["id_raw"]
    )
    assert values(sketches.sample_strata(curated_df, seed=1), "id_raw") != sorted(
        sample_pdf["id_raw"]
    )
