"""A soft sensor that estimates laboratory brix from the other instruments when the probe fails."""

from datetime import date

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
)

from panhouse.functions.clock import timestamp
from panhouse.functions.columns import alias_columns
from panhouse.functions.measures import is_finite, plausible_or_null
from panhouse.models.store import SEASON_CUTOFF
from panhouse.models.trees import fit_trees, with_prediction
from panhouse.operators.timeline import join_reading_asof
from panhouse.schemas import BLOCK, MEASURES, STATE
from panhouse.sources.dataset import read_tables
from panhouse.sources.scratch import materialize, make_scratch_path

# Fallback when there are no laboratory results to train on: the typical mid-batch brix.
NOMINAL_BRIX = 80.0

_SENSORS = [name for name in MEASURES if name != "brix"]


def match_samples(samples: DataFrame, raw: DataFrame) -> DataFrame:
    """As-of join laboratory samples to readings to get features, dropping unmatched samples."""
    matched = join_reading_asof(samples, raw, [STATE, *_SENSORS])
    return matched.filter(isnotnull("reading")).select(*samples.columns, "reading.*")


def _feature_columns() -> dict[str, Column]:
    return {BLOCK: col(BLOCK), STATE: col(STATE)} | {
        name: plausible_or_null(name) for name in _SENSORS
    }


def train_soft_sensor(
    matched: DataFrame, model_path: str, iqr_multiplier: float = 3.0
) -> None:
    """Fit a random forest to the matched samples that have a finite laboratory brix.

    Labels are clipped to `iqr_multiplier` interquartile ranges beyond the quartiles, which limits
    the influence of outliers such as a misplaced decimal point.
    """
    labelled = matched.filter(is_finite("brix_lab"))
    q1, q3 = labelled.select(percentile_approx("brix_lab", [0.25, 0.75])).first()[
        0
    ] or (0, 0)
    margin = iqr_multiplier * (q3 - q1)
    label = least(greatest("brix_lab", lit(q1 - margin)), lit(q3 + margin))
    features = _feature_columns()
    examples = labelled.select(
        "sample_id", *alias_columns(features), label.alias("label")
    )
    forest = RandomForestRegressor(
        numTrees=10,
        maxDepth=7,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.7",
        seed=0,
    )
    fit_trees(forest, examples, list(features), model_path)


def estimate_brix(readings: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_brix` to raw readings or matched samples, even if features are missing."""
    predicted = with_prediction(
        readings, _feature_columns(), RandomForestRegressionModel, model_path
    )
    estimate = coalesce("prediction", lit(NOMINAL_BRIX))
    return predicted.withColumn("predicted_brix", estimate).drop("prediction")


def brix_soft_sensor(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = SEASON_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Estimate laboratory brix without the brix probe, and return predicted and actual values.

    The model trains on samples taken before the cutoff and scores those taken at or after it.
    """
    matched = materialize(
        match_samples(*read_tables(spark, data_dir, "lab_samples", "pan_raw"))
    )
    is_training = col("sampled_at") < timestamp(cutoff)
    model_path = store or make_scratch_path(spark, "soft-sensor")
    train_soft_sensor(matched.filter(is_training), model_path)
    return estimate_brix(matched.filter(~is_training), model_path).select(
        "sample_id", BLOCK, col("id").alias("reading_id"), "brix_lab", "predicted_brix"
    )
