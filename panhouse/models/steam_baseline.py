"""Baseline steam flow per vessel during crystal growth. Days above the baseline suggest fouling.

The model is a least-squares linear regression on feed flow and level. It is solved in closed form
from each block's means and covariances, so fitting all blocks takes a single aggregation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from panhouse.functions.clock import date_of
from panhouse.functions.measures import is_plausible
from panhouse.functions.plant import GROWING
from panhouse.schemas import BLOCK, STATE, TIME
from panhouse.sources.dataset import read_table
from panhouse.sources.scratch import make_scratch_path

_STEAM = "vazao_vapor"
_FEED = "vazao_alimentacao"
_LEVEL = "nivel"

# Level is treated as collinear with feed if less than this fraction of its variance is unexplained.
_COLLINEARITY_TOLERANCE = 1e-12
_MIN_EXPECTED_FLOW = 1e-6


def filter_growth_readings(raw: DataFrame) -> DataFrame:
    """Return the crystal growth readings with plausible steam, feed and level values."""
    plausible = is_plausible(_STEAM) & is_plausible(_FEED) & is_plausible(_LEVEL)
    return raw.filter((col(STATE) == GROWING) & plausible)


def _variance(name: str) -> Column:
    """Return a population variance aggregate that is exactly 0 for a constant column."""
    return when(F.min(name) < F.max(name), var_pop(name)).otherwise(0.0)


def fit_steam_baseline(
    growth_df: DataFrame, model_path: str, min_readings: int = 20
) -> None:
    """Fit and save `intercept`, `per_feed` and `per_level` per block. Redundant features get 0."""
    moments = growth_df.groupBy(BLOCK).agg(
        count("*").alias("readings"),
        *(avg(name).alias(name) for name in (_STEAM, _FEED, _LEVEL)),
        _variance(_FEED).alias("feed_feed"),
        _variance(_LEVEL).alias("level_level"),
        covar_pop(_FEED, _LEVEL).alias("feed_level"),
        covar_pop(_FEED, _STEAM).alias("feed_steam"),
        covar_pop(_LEVEL, _STEAM).alias("level_steam"),
    )
    # Regress on feed first, then on the part of level that feed does not explain.
    level_feed_slope = zeroifnull(try_divide("feed_level", "feed_feed"))
    steam_feed_slope = zeroifnull(try_divide("feed_steam", "feed_feed"))
    residual_variance = col("level_level") - level_feed_slope * col("feed_level")
    residual_covariance = col("level_steam") - level_feed_slope * col("feed_steam")
    is_informative = residual_variance > _COLLINEARITY_TOLERANCE * col("level_level")
    per_level = when(is_informative, residual_covariance / residual_variance).otherwise(
        0.0
    )
    (
        moments.filter(col("readings") >= min_readings)
        .withColumn("per_level", per_level)
        .withColumn("per_feed", steam_feed_slope - col("per_level") * level_feed_slope)
        .withColumn("intercept", col(_STEAM) - _variable_part())
        .select(BLOCK, "intercept", "per_feed", "per_level")
        .write.parquet(model_path)
    )


def _variable_part() -> Column:
    return col("per_feed") * col(_FEED) + col("per_level") * col(_LEVEL)


def compare_with_baseline(growth_df: DataFrame, model_path: str) -> DataFrame:
    """Compare actual and expected mean steam flow per block and day.

    The model is linear, so predicting from the daily means gives the mean prediction.
    """
    daily_means = growth_df.groupBy(BLOCK, date_of(TIME).alias("data")).agg(
        count("*").alias("readings"),
        avg(_STEAM).alias("actual_mean"),
        avg(_FEED).alias(_FEED),
        avg(_LEVEL).alias(_LEVEL),
    )
    expected = col("intercept") + _variable_part()
    ratio = when(expected > _MIN_EXPECTED_FLOW, col("actual_mean") / expected)
    return daily_means.join(
        growth_df.sparkSession.read.parquet(model_path), BLOCK
    ).select(
        BLOCK,
        "data",
        "readings",
        "actual_mean",
        expected.alias("expected_mean"),
        ratio.alias("steam_ratio"),
    )


def steam_baseline_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare each vessel's daily steam flow with its fitted baseline to detect fouling.

    Returns one row per vessel and day. The baseline is fitted on all the vessel's growth readings.
    """
    growth_df = filter_growth_readings(read_table(spark, data_dir, "pan_raw"))
    model_path = store or make_scratch_path(spark, "steam-baseline")
    fit_steam_baseline(growth_df, model_path)
    return compare_with_baseline(growth_df, model_path)
