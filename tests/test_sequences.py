"""Tests for order-dependent operators: parity with plain Python and handling of data skew."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, timestamp_seconds, when

from panhouse.operators import sequences
from panhouse.operators.percentiles import exact_percentiles
from panhouse.operators.runs import RunRule, find_runs
from panhouse.operators.sequences import (
    SLICE,
    highest,
    last_value_fold,
    nth_lowest,
    with_running_aggregates,
    total,
)
from panhouse.schemas import (
    BLOCK,
    DOUBLE,
    LONG,
    RAW,
    READING_ORDER,
    STATE,
    TIME,
    build_schema,
)
from tests.comparison import assert_same_rows
from tests.rows import make_timestamp, make_reading, table, values


@pytest.fixture(
    params=[0, 1, 64], ids=["one slice", "few slices", "about a row per slice"]
)
def any_slicing(request, monkeypatch):
    monkeypatch.setattr(sequences, "SLICES_PER_CORE", request.param)


def generate_unordered_readings() -> list[dict]:
    rng = Random(1)
    return [
        make_reading(
            reading_id,
            make_timestamp(f"07:{rng.choice([0, rng.randrange(25)]):02}"),
            rng.choice([101, 101, 102, 103]),
            brix=rng.choice([None, float(rng.randrange(50))]),
            estado_batelada=rng.choice([1, 1, 1, 2]),
        )
        for reading_id in rng.sample(range(-(2**40), 2**40), 400)
    ]


def group_by_block(rows: list[dict]) -> list[list[dict]]:
    sorted_rows = sorted(rows, key=lambda row: (row[BLOCK], row[TIME], row["id"]))
    return [
        list(series) for _, series in groupby(sorted_rows, key=lambda row: row[BLOCK])
    ]


def get_non_null_brix(rows: list[dict]) -> list[float]:
    return [row["brix"] for row in rows if row["brix"] is not None]


def test_running_aggregates_span_all_slices(spark, any_slicing):
    rows, expected = generate_unordered_readings(), []
    for series in group_by_block(rows):
        for index, row in enumerate(series):
            preceding = get_non_null_brix(series[:index])
            following = get_non_null_brix(series[index + 1 :])
            adjacent_values = (
                next(reversed(preceding), None),
                next(iter(following), None),
            )
            expected.append(
                (
                    row["id"],
                    float(sum(preceding)),
                    max(following, default=None),
                    *adjacent_values,
                )
            )
    result_df = with_running_aggregates(
        table(spark, RAW, rows),
        [BLOCK],
        READING_ORDER,
        before={"sum": total("brix"), "previous": last_value_fold("brix")},
        after={"peak": highest("brix"), "next": last_value_fold("brix")},
    )
    assert_same_rows(
        result_df.select("id", "sum", "peak", "previous", "next").collect(), expected
    )


def test_runs_are_merged_across_slices(spark, any_slicing):
    rows, expected = generate_unordered_readings(), []
    for series in group_by_block(rows):
        runs = [list(run) for _, run in groupby(series, key=lambda row: row[STATE])]
        next_ids = [run[0]["id"] for run in runs[1:]] + [None]
        for run, next_id in zip(runs, next_ids, strict=True):
            last_brix = next(reversed(get_non_null_brix(run)), None)
            expected.append((run[0]["id"], run[-1]["id"], next_id, len(run), last_brix))
    rule = RunRule(
        [BLOCK], [STATE], lambda previous, current: previous[STATE] == current[STATE]
    )
    runs = find_runs(table(spark, RAW, rows), rule, final=last_value_fold("brix"))
    result_df = runs.select("first.id", "last.id", "next.id", "readings", "final")
    assert_same_rows(result_df.collect(), expected)


def test_weighted_percentiles_match_numpy_on_unaggregated_values(spark, any_slicing):
    rng = Random(2)
    groups = {
        size: [float(rng.randrange(-60, 60)) for _ in range(size)]
        for size in (1, 2, 500)
    }
    rows = [
        {"key": key, "value": value} for key, group in groups.items() for value in group
    ]
    observations_df = table(spark, build_schema(key=LONG, value=DOUBLE), rows)
    counts_df = observations_df.groupBy("key", "value").agg(count("*").alias("weight"))
    fractions = {"least": 0.0, "tenth": 0.1, "median": 0.5, "most": 1.0}
    expected = [
        (key, len(group), *np.quantile(group, list(fractions.values())).tolist())
        for key, group in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(counts_df, ["key"], fractions).collect(), expected
    )


def test_skewed_timestamp_is_distributed_across_slices(spark):
    epoch_seconds = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(60_000).withColumn(
        TIME, timestamp_seconds(epoch_seconds).cast("timestamp_ntz")
    )
    slice_sizes = values(
        sequences.with_slices(skewed_df, READING_ORDER).groupBy(SLICE).count(), "count"
    )
    assert max(slice_sizes) < 60_000 / 25


@pytest.mark.parametrize("rank", [1, 7, 150, 305, 306, None])
def test_nth_lowest_handles_sparse_ids(spark, rank):
    ids = [-(2**62), -5, 0, *range(2**33, 2**33 + 300), 2**50, 2**63 - 1]
    ids_df = table(spark, build_schema(id=LONG), [{"id": row_id} for row_id in ids])
    assert nth_lowest(ids_df, "id", rank) == ids[:rank][-1]
