"""Polling data quality: late arrivals, duplicates, gaps and daily coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    least,
    lit,
    max_by,
    stack,
    when,
)

from panhouse.functions.clock import (
    DAY,
    MINUTE,
    date_of,
    epoch_micros,
    is_within,
    to_micros,
    period_no,
    period_of_micros,
    seconds_between,
)
from panhouse.functions.measures import is_finite
from panhouse.functions.plant import MAX_SILENCE
from panhouse.operators.sequences import highest, with_running_aggregates, total
from panhouse.operators.timeline import reporting_spans
from panhouse.schemas import BLOCK, MEASURES, TIME, VALUE_COLUMNS
from panhouse.sources.dataset import read_table, read_tables
from panhouse.sources.scratch import materialize

_QUARTER_HOUR = timedelta(minutes=15)


def find_late_arrivals(
    raw: DataFrame, grace_period: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find readings more than `grace_period` behind the latest event time ingested before them."""
    arrivals = raw.select("id", BLOCK, TIME)
    return (
        with_running_aggregates(
            arrivals, [], ["id"], before={"frontier": highest(TIME)}
        )
        .filter(~is_within(TIME, "frontier", grace_period))
        .withColumn("late_s", seconds_between(TIME, "frontier"))
        .withColumn("days_behind", datediff(date_of("frontier"), date_of(TIME)))
    )


def deduplicate_retries(raw: DataFrame) -> DataFrame:
    """Keep the last inserted reading per block and timestamp, adding `copies` and `conflicting`.

    Uses a single aggregation, so duplicates caused by a stuck clock are combined map-side.
    """
    dedup_keys = [BLOCK, TIME]
    null_mask = sum(
        isnull(name).cast("int") * (1 << bit) for bit, name in enumerate(VALUE_COLUMNS)
    )
    conflict_checks = [
        F.min(value) < F.max(value) for value in (null_mask, *VALUE_COLUMNS)
    ]
    deduplicated = raw.groupBy(*dedup_keys).agg(
        *(
            max_by(name, "id").alias(name)
            for name in raw.columns
            if name not in dedup_keys
        ),
        count("*").alias("copies"),
        greatest(*conflict_checks).alias("conflicting"),
    )
    return deduplicated.select(*raw.columns, "copies", "conflicting")


def _count_readings_up_to(raw: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Count the readings at or before each cutoff (`moment`, in epoch microseconds).

    Readings are bucketed by minute, keeping exact timestamps only in minutes that contain a cutoff.
    """
    minute = period_of_micros(col("moment"), MINUTE).alias("minute")
    cutoff_minutes = cutoffs.select(minute, lit(True).alias("exact")).distinct()
    bucketed_time = when(col("exact"), col("moment")).otherwise(
        col("minute") * to_micros(MINUTE)
    )
    readings = (
        raw.select(epoch_micros(TIME).alias("moment"))
        .select("moment", minute)
        .join(cutoff_minutes, "minute", "left")
        .select(bucketed_time.alias("moment"), lit(False).alias("asked"))
    )
    bucket_counts = materialize(
        readings.unionByName(cutoffs.withColumn("asked", lit(True)))
        .groupBy("moment")
        .agg(count_if(~col("asked")).alias("here"), F.max("asked").alias("asked"))
    )
    running_counts = with_running_aggregates(
        bucket_counts, [], ["moment"], before={"earlier": total("here")}
    )
    return running_counts.filter("asked").select(
        "moment", (col("earlier") + col("here")).alias("seen")
    )


def find_gaps(raw: DataFrame, max_gap: timedelta = MAX_SILENCE) -> DataFrame:
    """Find each block's gaps longer than `max_gap` and count other blocks' readings during each."""
    previous_end = lag("last_at").over(Window.partitionBy(BLOCK).orderBy("period"))
    gaps = materialize(
        reporting_spans(raw, max_gap)
        .select(
            BLOCK, previous_end.alias("gap_start"), col("first_at").alias("gap_end")
        )
        .filter(~is_within("gap_start", "gap_end", max_gap))
    )
    # A block has no readings during its gap, so any rise in the plant-wide count is from others.
    boundary_generator = stack(
        lit(2), epoch_micros("gap_start"), lit(-1), epoch_micros("gap_end") - 1, lit(1)
    )
    boundaries = gaps.select("*", boundary_generator.alias("moment", "sign"))
    return (
        boundaries.join(
            _count_readings_up_to(raw, boundaries.select("moment")), "moment"
        )
        .groupBy(*gaps.columns, seconds_between("gap_start", "gap_end").alias("gap_s"))
        .agg(F.sum(col("sign") * col("seen")).alias("other_readings"))
    )


def compute_daily_coverage(raw: DataFrame, poll_blocks: DataFrame) -> DataFrame:
    """Compute availability for every configured or reporting block on each day that has data."""
    is_complete = least(*map(is_finite, MEASURES))
    daily_counts = materialize(
        raw.groupBy(BLOCK, date_of(TIME).alias("data"), period_no(TIME, _QUARTER_HOUR))
        .agg(count("*").alias("readings"), bool_or(is_complete).alias("good"))
        .groupBy(BLOCK, "data")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("covered_quarters"),
            count_if("good").alias("good_quarters"),
        )
    )
    configured = poll_blocks.select(BLOCK, lit(True).alias("listed"))
    blocks = configured.join(
        daily_counts.select(BLOCK).distinct(), BLOCK, "full"
    ).fillna(False)
    # The collected array stays small: one element per calendar day.
    days = daily_counts.select(collect_set("data")).scalar()
    return (
        blocks.withColumn("days", days)
        .select(BLOCK, explode("days").alias("data"), "listed")
        .join(daily_counts, [BLOCK, "data"], "left")
        .fillna(0, ["readings", "covered_quarters", "good_quarters"])
        .withColumn("availability", col("good_quarters") / (DAY // _QUARTER_HOUR))
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving readings in the raw table.

    `days_behind` shows the lookback the gold layer needs, and which days must be re-exported.
    """
    return find_late_arrivals(read_table(spark, data_dir, "pan_raw"))


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried inserts in the raw table to one reading per vessel and timestamp."""
    return deduplicate_retries(read_table(spark, data_dir, "pan_raw"))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each vessel's readings, and whether other vessels kept reporting.

    Returns one row per gap. A gap with no other readings indicates a collector or plant-wide fault.
    """
    return find_gaps(read_table(spark, data_dir, "pan_raw"))


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data availability per block, including non-reporting and unconfigured blocks.

    Returns one row per block and day, showing how much of the day the data behind a KPI covers.
    """
    return compute_daily_coverage(
        *read_tables(spark, data_dir, "pan_raw", "poll_blocks")
    )
