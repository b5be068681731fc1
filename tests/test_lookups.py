"""Tests that broadcast and salted lookup joins return the same rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from panhouse.operators.lookups import (
    BROADCAST_CELLS,
    KEY_ROWS,
    join_lookup,
    join_summaries,
)
from panhouse.session import session_setting
from tests.rows import values

OVER_BROADCAST_LIMIT = BROADCAST_CELLS + 1


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, and some have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 > 0, col("id") % 50)
    return spark.range(6000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(40).select(col("id").alias("key"), (col("id") * 2).alias("fact"))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("size", [None, OVER_BROADCAST_LIMIT])
def test_lookup_join_matches_plain_join(rows, lookup, how, size):
    actual_df = join_lookup(rows, lookup, ["key"], "id", how, size)
    expected_df = rows.join(lookup, "key", how)
    assert values(actual_df, *actual_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_large_lookup_join_spreads_hot_key_across_partitions(spark, rows, lookup):
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = join_lookup(rows, lookup, ["key"], "id", size=OVER_BROADCAST_LIMIT)
        counts_df = (
            joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        partition_sizes = values(counts_df, "count")
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8


@pytest.fixture
def summaries(rows):
    return rows.groupBy("key").agg(
        count("*").alias(KEY_ROWS), F.max("id").alias("fact")
    )


@pytest.mark.parametrize("rows_per_share", [7, 100, 6000])
def test_each_row_joins_its_summary_once_regardless_of_salting(
    rows, summaries, rows_per_share
):
    actual_df = join_summaries(
        rows, summaries, ["key"], ["id"], rows_per_share=rows_per_share
    )
    input_rows = values(rows, "id", "key")
    max_id_by_key = {key: row_id for row_id, key in sorted(input_rows)}
    assert sorted(actual_df.collect()) == [
        (*row, max_id_by_key[row[1]]) for row in sorted(input_rows)
    ]


def test_hot_key_is_salted_when_summaries_cannot_be_broadcast(spark, rows, summaries):
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.shuffle.partitions", 64),
    ):
        joined_df = join_summaries(rows, summaries, ["key"], ["id"], rows_per_share=100)
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 6000 / 8
