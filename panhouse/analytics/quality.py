"""Batch quality records: laboratory results and process limit violations per batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from panhouse.functions.clock import period_no
from panhouse.functions.measures import finite, is_finite
from panhouse.functions.plant import MAX_SILENCE
from panhouse.operators.batches import find_batches
from panhouse.operators.limits import excess, with_limits
from panhouse.operators.sequences import (
    SLICE,
    with_running_aggregates,
    total,
    with_slices,
)
from panhouse.schemas import BLOCK, MEASURES, READING_ORDER, STATE, TIME
from panhouse.sources.dataset import read_tables
from panhouse.sources.scratch import materialize


def _count_batch_checks(raw: DataFrame, limits: DataFrame) -> DataFrame:
    """Count limit `checks` per batch, with failure counts in a column named after each sensor."""
    checked = with_limits(with_slices(raw, READING_ORDER), limits, "left").select(
        BLOCK,
        STATE,
        SLICE,
        *READING_ORDER,
        sum(excess(sensor).isNotNull().cast("int") for sensor in MEASURES).alias(
            "checks"
        ),
        *(
            zeroifnull((excess(sensor) > 0).cast("int")).alias(sensor)
            for sensor in MEASURES
        ),
    )
    counts = {name: total(name) for name in ("checks", *MEASURES)}
    return find_batches(checked, **counts).select(
        BLOCK,
        col("first.id").alias("first_id"),
        col("first")[TIME].alias("started_at"),
        col("last")[TIME].alias("ended_at"),
        "is_complete",
        *counts,
    )


def _aggregate_lab_results(batches: DataFrame, samples: DataFrame) -> DataFrame:
    """Aggregate laboratory samples per batch.

    Samples are pre-aggregated by timestamp, then range-joined to batches using 30-minute bins.
    """
    sample_stats = samples.groupBy(BLOCK, "sampled_at").agg(
        count("*").alias("samples"),
        max_by("brix_lab", when(is_finite("brix_lab"), col("sample_id"))).alias(
            "brix_lab"
        ),
        F.sum(finite("pureza_lab")).alias("purity_sum"),
        count(finite("pureza_lab")).alias("purities"),
    )
    sample_stats = sample_stats.withColumn(
        "period", period_no("sampled_at", MAX_SILENCE)
    )
    periods = sequence(
        period_no("started_at", MAX_SILENCE), period_no("ended_at", MAX_SILENCE)
    )
    measured_at = when(isnotnull("brix_lab"), col("sampled_at"))
    return (
        batches.withColumn("period", explode(periods))
        .join(sample_stats, [BLOCK, "period"])
        .filter(col("sampled_at").between(col("started_at"), col("ended_at")))
        .groupBy("first_id")
        .agg(
            F.sum("samples").alias("samples"),
            max_by("brix_lab", measured_at).alias("final_brix_lab"),
            try_divide(F.sum("purity_sum"), F.sum("purities")).alias("pureza_lab_mean"),
        )
    )


def build_quality_records(
    raw: DataFrame, samples: DataFrame, limits: DataFrame
) -> DataFrame:
    """Build one quality record per batch.

    The status is `conforming`, `deviating`, or `unchecked` if no limit check applied.
    """
    batches = materialize(_count_batch_checks(raw, limits))
    numbered = with_running_aggregates(
        batches, [BLOCK], ["started_at", "first_id"], {"earlier": total(lit(1))}
    )
    failed_checks = sum(map(col, MEASURES))
    failed_sensors = [when(col(sensor) > 0, sensor) for sensor in sorted(MEASURES)]
    status = when(col("checks") == 0, "unchecked").when(failed_checks > 0, "deviating")
    return numbered.join(
        _aggregate_lab_results(batches, samples), "first_id", "left"
    ).select(
        BLOCK,
        (col("earlier") + 1).alias("batch_no"),
        "started_at",
        "ended_at",
        "is_complete",
        zeroifnull("samples").alias("samples"),
        "final_brix_lab",
        "pureza_lab_mean",
        "checks",
        failed_checks.alias("failed_checks"),
        concat_ws(",", *failed_sensors).alias("failed_sensors"),
        status.otherwise("conforming").alias("status"),
    )


def batch_quality_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch with its laboratory results and process limit violations."""
    return build_quality_records(
        *read_tables(spark, data_dir, "pan_raw", "lab_samples", "sensor_limits")
    )
