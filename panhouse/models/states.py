"""Predict the batch state from the measures alone, for readings with a missing or invalid code."""

from datetime import date

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from panhouse.functions.clock import timestamp
from panhouse.functions.columns import alias_columns
from panhouse.functions.plant import has_known_state
from panhouse.models.store import SEASON_CUTOFF
from panhouse.models.trees import bin_sensor, fit_trees, with_prediction
from panhouse.schemas import BLOCK, MEASURES, STATE, TIME
from panhouse.sources.dataset import read_table
from panhouse.sources.scratch import make_scratch_path

_NUM_BINS = 40


def _feature_columns() -> dict[str, Column]:
    return {name: bin_sensor(name, _NUM_BINS) for name in MEASURES}


def train_state_classifier(raw: DataFrame, model_path: str) -> None:
    """Fit a decision tree to all readings with a known state.

    Readings with the same binned features and state are aggregated into one weighted example, so
    the table that training repeatedly scans barely grows with the polling rate.
    """
    features = _feature_columns()
    examples = (
        raw.filter(has_known_state())
        .groupBy(*alias_columns(features), col(STATE).alias("label"))
        .agg(count("*").alias("weight"))
    )
    tree = DecisionTreeClassifier(
        maxDepth=9, maxBins=_NUM_BINS + 2, weightCol="weight", seed=0
    )
    fit_trees(tree, examples, list(features), model_path)


def classify_states(raw: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_state` to readings; it is null only if the training set was empty."""
    predicted = with_prediction(
        raw, _feature_columns(), DecisionTreeClassificationModel, model_path
    )
    return predicted.select(
        *raw.columns, col("prediction").cast("int").alias("predicted_state")
    )


def state_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = SEASON_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Predict the batch state from the measures to impute missing and invalid codes.

    The model trains on the labelled readings before the cutoff and classifies all others.
    """
    raw = read_table(spark, data_dir, "pan_raw")
    is_training = has_known_state() & (col(TIME) < timestamp(cutoff))
    model_path = store or make_scratch_path(spark, "state-classifier")
    train_state_classifier(raw.filter(is_training), model_path)
    classified = classify_states(raw.filter(~is_training), model_path)
    return classified.select("id", BLOCK, STATE, "predicted_state")
