"""Comparison of online instrument readings with laboratory results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    regr_slope,
    when,
    zeroifnull,
)

from panhouse.functions.clock import DAY, epoch_micros, to_micros, seconds_between
from panhouse.functions.measures import finite
from panhouse.operators.timeline import join_reading_asof
from panhouse.schemas import BLOCK, TIME
from panhouse.sources.dataset import read_tables

_LAB_MEASURES = ("brix", "pureza")

# A misplaced decimal point puts any real lab result outside the lab range. The online range allows
# for large probe errors; values outside it are fault codes or spikes.
VALID_LAB_BRIX_RANGE = (10.5, 100)
VALID_ONLINE_BRIX_RANGE = (0, 150)


def compute_instrument_errors(samples: DataFrame, raw: DataFrame) -> DataFrame:
    """As-of join each lab sample to its online reading and compute the measurement errors."""
    reading = col("reading")
    errors = [
        (finite(reading[m]) - finite(f"{m}_lab")).alias(f"{m}_error")
        for m in _LAB_MEASURES
    ]
    return join_reading_asof(samples, raw, _LAB_MEASURES).select(
        "sample_id",
        BLOCK,
        "sampled_at",
        reading["id"].alias("reading_id"),
        seconds_between(reading[TIME], "sampled_at").alias("age_s"),
        *errors,
        "brix_lab",
    )


def estimate_probe_drift(errors: DataFrame, tolerance: float = 1) -> DataFrame:
    """Fit a linear trend to each sampled brix probe's errors from `compute_instrument_errors`.

    A sample is excluded and counted in `set_aside` if its lab or online value is missing or out of
    range, never because of the size of the error. `needs_calibration` is true if the absolute
    fitted error at the last valid sample exceeds `tolerance`, and null without valid samples. If
    all valid samples share one timestamp, the slope is null and the mean error is used instead.
    """
    error = col("brix_error")
    day = col("day")
    lab_brix = col("brix_lab")
    is_valid = lab_brix.between(*VALID_LAB_BRIX_RANGE) & (lab_brix + error).between(
        *VALID_ONLINE_BRIX_RANGE
    )
    masked_columns = {
        name: when(is_valid, col(name)) for name in ("brix_error", "sampled_at")
    }
    trends = (
        errors.filter(isnotnull(BLOCK))
        .withColumns(masked_columns)
        .withColumn("day", epoch_micros("sampled_at") / to_micros(DAY))
        .groupBy(BLOCK)
        .agg(
            count(error).alias("samples"),
            count_if(error.isNull()).alias("set_aside"),
            F.max("sampled_at").alias("last_sampled_at"),
            avg(error).alias("mean_error"),
            when(F.min(day) < F.max(day), regr_slope(error, day)).alias(
                "drift_per_day"
            ),
            (F.max(day) - avg(day)).alias("days_on"),
        )
    )
    latest_error = col("mean_error") + zeroifnull("drift_per_day") * col("days_on")
    calibration_columns = {
        "latest_error": latest_error,
        "needs_calibration": F.abs(latest_error) > tolerance,
    }
    return trends.withColumns(calibration_columns).drop("days_on")


def lab_asof_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each lab sample to the online reading as of its sampling time.

    Returns one row per sample, with the errors of the brix and purity instruments.
    """
    samples, raw = read_tables(spark, data_dir, "lab_samples", "pan_raw")
    return compute_instrument_errors(samples, raw).drop("brix_lab")


def brix_probe_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brix probe's drift rate against lab results and whether it needs calibration."""
    return estimate_probe_drift(
        compute_instrument_errors(
            *read_tables(spark, data_dir, "lab_samples", "pan_raw")
        )
    )
