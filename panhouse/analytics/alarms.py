"""Alarm reports that group limit violations into excursions and line-wide alarm floods."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    last,
    when,
)

from panhouse.functions.clock import period_no, period_start
from panhouse.functions.columns import alias_columns
from panhouse.operators.limits import excess, with_limits
from panhouse.operators.runs import RunRule, find_runs
from panhouse.operators.sensors import aggregate_per_sensor
from panhouse.operators.sequences import SLICE, highest, with_slices
from panhouse.schemas import BLOCK, MEASURES, READING_ORDER, TIME
from panhouse.sources.dataset import read_tables


def _get_excursion_checks(raw: DataFrame, limits: DataFrame) -> DataFrame:
    """Return one row per limit check that can affect an excursion, with its `sensor` and `excess`.

    A passing check that follows another passing check is redundant. This covers nearly all checks,
    so they are nulled out before the sensor columns are unpivoted.
    """
    id_cols = [BLOCK, SLICE, *READING_ORDER]
    checks = with_limits(with_slices(raw, READING_ORDER), limits).select(
        *id_cols, *(excess(sensor).alias(sensor) for sensor in MEASURES)
    )
    slice_window = Window.partitionBy(BLOCK, SLICE).orderBy(*READING_ORDER)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)

    def null_if_redundant(sensor: str) -> Column:
        previous_passed = (
            last(sensor, ignorenulls=True).over(preceding_window).eqNullSafe(0.0)
        )
        return when((col(sensor) > 0) | ~previous_passed, col(sensor))

    relevant_checks = checks.select(
        *id_cols, *alias_columns({name: null_if_redundant(name) for name in MEASURES})
    )
    return relevant_checks.unpivot(id_cols, list(MEASURES), "sensor", "excess").dropna(
        subset="excess"
    )


def _both_checks_failed(earlier: Column, later: Column) -> Column:
    return (earlier["excess"] > 0) & (later["excess"] > 0)


def find_excursions(raw: DataFrame, limits: DataFrame) -> DataFrame:
    """Find runs of failed checks per block and sensor, with their peak excess and recovery time."""
    rule = RunRule([BLOCK, "sensor"], ["excess"], _both_checks_failed)
    runs = find_runs(
        _get_excursion_checks(raw, limits), rule, worst_excess=highest("excess")
    )
    return runs.filter(col("worst_excess") > 0).select(
        col("first.id").alias("first_id"),
        "sensor",
        BLOCK,
        col("first")[TIME].alias("started_at"),
        col("last")[TIME].alias("ended_at"),
        "readings",
        "worst_excess",
        col("next")[TIME].alias("recovered_at"),
    )


def find_alarm_floods(
    raw: DataFrame,
    limits: DataFrame,
    period: timedelta = timedelta(minutes=10),
    min_pans: int = 3,
    min_fraction: float = 0.5,
) -> DataFrame:
    """Find consecutive periods where many of a line's checked vessels fail on the same sensor."""

    def count_checks(sensor: str) -> dict[str, Column]:
        return {
            "checks": count(excess(sensor)),
            "failures": count_if(excess(sensor) > 0),
        }

    readings = with_limits(raw, limits).withColumn("period", period_no(TIME, period))
    check_counts = aggregate_per_sensor(
        readings, ["fluxo", BLOCK, "period"], count_checks
    ).filter("checks > 0")
    has_failures = col("failures") > 0
    num_failing = col("failing")
    period_window = Window.partitionBy("fluxo", "sensor", "period")
    period_rank = dense_rank().over(
        Window.partitionBy("fluxo", "sensor").orderBy("period")
    )
    return (
        check_counts.withColumn("failing", count_if(has_failures).over(period_window))
        .withColumn("checked", count("*").over(period_window))
        .filter(
            has_failures
            & (num_failing >= min_pans)
            & (num_failing >= col("checked") * min_fraction)
        )
        .withColumn("flood", col("period") - period_rank)
        .groupBy("fluxo", "sensor", "flood")
        .agg(
            period_start(F.min("period"), period).alias("started_at"),
            period_start(F.max("period") + 1, period).alias("ended_at"),
            F.max("failing").alias("peak_pans"),
            count_distinct(BLOCK).alias("pans"),
            F.sum("failures").alias("failed_checks"),
        )
        .drop("flood")
    )


def limit_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group out-of-limit values into excursions, with length, peak excess and recovery time.

    Returns one row per vessel, sensor and excursion, so an hour out of limits is reported as one
    event rather than thousands of alarms.
    """
    return find_excursions(*read_tables(spark, data_dir, "pan_raw", "sensor_limits"))


def alarm_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alarm floods, in which many vessels violate the same sensor's limits at once.

    Returns one row per line, sensor and flood. Floods point to a shared cause, such as the
    condenser or the steam supply.
    """
    return find_alarm_floods(*read_tables(spark, data_dir, "pan_raw", "sensor_limits"))
