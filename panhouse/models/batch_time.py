"""Predict a running batch's remaining minutes from its state, level, brix and elapsed time."""

from datetime import date

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, floor, greatest, lit

from panhouse.functions.clock import seconds_between, timestamp
from panhouse.functions.columns import alias_columns
from panhouse.models.store import SEASON_CUTOFF
from panhouse.models.trees import bin_sensor, fit_trees, with_prediction
from panhouse.operators.batches import get_complete_batch_readings
from panhouse.operators.lookups import join_lookup
from panhouse.schemas import BLOCK, STATE, TIME
from panhouse.sources import files
from panhouse.sources.dataset import read_table
from panhouse.sources.scratch import materialize, make_scratch_path

# Fallback duration when there are no completed batches to train on.
NOMINAL_BATCH_MINUTES = 180.0

_SENSORS = ("nivel", "brix")
_NUM_BINS = 50
_AGE_BIN_MINUTES = 5


def batch_progress(raw: DataFrame) -> DataFrame:
    """Return readings of complete batches with `elapsed_min`, `remaining_min` and batch bounds."""
    started_at = col("first")[TIME]
    ended_at = col("last")[TIME]
    return get_complete_batch_readings(raw, _SENSORS).select(
        "id",
        BLOCK,
        STATE,
        *_SENSORS,
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        (seconds_between(started_at, TIME) / 60).alias("elapsed_min"),
        (seconds_between(TIME, ended_at) / 60).alias("remaining_min"),
    )


def _feature_columns() -> dict[str, Column]:
    return {
        STATE: col(STATE),
        "age": floor(col("elapsed_min") / _AGE_BIN_MINUTES),
        "usual_min": col("usual_min"),
        **{name: bin_sensor(name, _NUM_BINS) for name in _SENSORS},
    }


def _with_typical_duration(readings: DataFrame, model_path: str) -> DataFrame:
    durations = readings.sparkSession.read.parquet(files.join(model_path, "lengths"))
    return join_lookup(readings, durations, [BLOCK], spread_by="id", how="left")


def train_time_remaining(progress: DataFrame, model_path: str) -> None:
    """Save each block's typical batch duration and a tree fitted to binned, weighted readings."""
    avg_duration = F.round(avg(col("elapsed_min") + col("remaining_min"))).alias(
        "usual_min"
    )
    progress.groupBy(BLOCK).agg(avg_duration).write.parquet(
        files.join(model_path, "lengths")
    )
    features = _feature_columns()
    examples = (
        _with_typical_duration(progress, model_path)
        .groupBy(*alias_columns(features))
        .agg(
            F.round(avg("remaining_min"), 3).alias("label"), count("*").alias("weight")
        )
    )
    tree = DecisionTreeRegressor(
        maxDepth=8,
        maxBins=_NUM_BINS + 2,
        minInstancesPerNode=5,
        weightCol="weight",
        seed=0,
    )
    fit_trees(tree, examples, list(features), model_path)


def predict_time_remaining(readings: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_min` to readings, which must have the elapsed batch time in `elapsed_min`."""
    enriched = _with_typical_duration(readings, model_path)
    predicted = with_prediction(
        enriched, _feature_columns(), DecisionTreeRegressionModel, model_path
    )
    fallback = greatest(NOMINAL_BATCH_MINUTES - col("elapsed_min"), lit(0.0))
    minutes = coalesce("prediction", fallback)
    return predicted.select(*readings.columns, minutes.alias("predicted_min"))


def batch_time_remaining(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = SEASON_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Predict each running batch's remaining minutes at every reading.

    The model trains on batches that end before the cutoff and scores those starting at or after it.
    """
    progress = materialize(batch_progress(read_table(spark, data_dir, "pan_raw")))
    model_path = store or make_scratch_path(spark, "batch-time")
    train_time_remaining(
        progress.filter(col("ended_at") < timestamp(cutoff)), model_path
    )
    holdout = progress.filter(col("started_at") >= timestamp(cutoff))
    predicted = predict_time_remaining(holdout, model_path)
    return predicted.select(
        "id", BLOCK, "elapsed_min", "remaining_min", "predicted_min"
    )
