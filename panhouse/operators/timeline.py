"""Time-series operators for readings: hold durations, reporting spans and as-of joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, when, zeroifnull

from panhouse.functions.clock import is_within, to_micros, micros_between, period_no
from panhouse.functions.plant import MAX_SILENCE
from panhouse.operators.sequences import (
    select_with_neighbours,
    lowest,
    last_value_fold,
    with_running_aggregates,
)
from panhouse.schemas import BLOCK, READING_ORDER, TIME

# Maximum age of a reading that can be matched to a laboratory sample.
LAB_TOLERANCE = timedelta(minutes=15)


def with_hold_duration(raw: DataFrame, max_gap: timedelta = MAX_SILENCE) -> DataFrame:
    """Add `hold`: microseconds until the block's next reading, capped at `max_gap`; 0 if none."""
    with_next_at = with_running_aggregates(
        raw, [BLOCK], READING_ORDER, after={"next_at": lowest(TIME)}
    )
    hold = least(zeroifnull(micros_between(TIME, "next_at")), lit(to_micros(max_gap)))
    return with_next_at.withColumn("hold", hold).drop("next_at")


def reporting_spans(raw: DataFrame, max_gap: timedelta = MAX_SILENCE) -> DataFrame:
    """Aggregate `first_at`, `last_at` and `readings` per block and tumbling window of `max_gap`.

    A gap longer than `max_gap` cannot fit in one window, so these rows suffice to detect them all.
    """
    return raw.groupBy(BLOCK, period_no(TIME, max_gap).alias("period")).agg(
        F.min(TIME).alias("first_at"),
        F.max(TIME).alias("last_at"),
        count("*").alias("readings"),
    )


def join_reading_asof(
    samples: DataFrame,
    raw: DataFrame,
    columns: Sequence[str],
    tolerance: timedelta = LAB_TOLERANCE,
) -> DataFrame:
    """Join each laboratory sample to its block's latest `reading` as of `sampled_at`.

    `reading` is a struct of the id, the time and `columns`, or null if none is within `tolerance`.
    Samples and readings are unioned into one ordered sequence to avoid a range join.
    """
    readings = raw.select(BLOCK, *READING_ORDER, lit(False).alias("asks"), *columns)
    sample_events = samples.select(
        BLOCK,
        col("sampled_at").alias(TIME),
        col("sample_id").alias("id"),
        lit(True).alias("asks"),
        struct(*samples.columns).alias("sample"),
    )
    is_sample = col("asks")
    order = [TIME, "asks", "id"]
    events = select_with_neighbours(
        readings.unionByName(sample_events, allowMissingColumns=True),
        [BLOCK],
        order,
        is_sample,
    )
    latest = last_value_fold(when(~is_sample, struct(*READING_ORDER, *columns)))
    with_latest = with_running_aggregates(
        events, [BLOCK], order, before={"latest": latest}
    )
    matched_reading = when(
        is_within(col("latest")[TIME], TIME, tolerance), col("latest")
    )
    return with_latest.filter(is_sample).select(
        "sample.*", matched_reading.alias("reading")
    )
