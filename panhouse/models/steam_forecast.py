"""Hour-ahead forecast of each vessel's steam demand, for the boiler house.

Steam use follows the batch cycle, so the features describe the vessel's position in its cycle at
the end of the previous hour. The label is normalized by the vessel's mean demand, which lets large
and small vessels share one model.
"""

from datetime import date

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from panhouse.functions.clock import (
    HOUR,
    floor_time,
    interval,
    seconds_between,
    timestamp,
)
from panhouse.functions.columns import alias_columns
from panhouse.functions.measures import is_plausible, plausible_or_null
from panhouse.functions.plant import has_known_state
from panhouse.models.store import SEASON_CUTOFF
from panhouse.models.trees import fit_trees, with_prediction
from panhouse.schemas import BLOCK, READING_ORDER, STATE, TIME
from panhouse.sources import files
from panhouse.sources.dataset import read_table
from panhouse.sources.scratch import materialize, make_scratch_path

_STEAM = "vazao_vapor"
_HOUR_KEY = [BLOCK, "hour_start"]


def hourly_demand(raw: DataFrame) -> DataFrame:
    """Return the mean steam flow (`actual`) and last reading (`closing`) per block and hour."""
    reading = struct(
        *READING_ORDER,
        _STEAM,
        when(has_known_state(), col(STATE)).alias(STATE),
        plausible_or_null("nivel").alias("nivel"),
        plausible_or_null("brix").alias("brix"),
    )
    return (
        raw.filter(is_plausible(_STEAM))
        .groupBy(BLOCK, floor_time(TIME, HOUR).alias("hour_start"))
        .agg(avg(_STEAM).alias("actual"), F.max(reading).alias("closing"))
    )


def _build_next_hour_inputs(demand: DataFrame, model_path: str) -> DataFrame:
    """Shift demand forward one hour to use as lagged inputs, and join each block's baseline."""
    baselines = demand.sparkSession.read.parquet(files.join(model_path, "baselines"))
    lagged = demand.withColumn("hour_start", col("hour_start") + interval(HOUR))
    return lagged.withColumnRenamed("actual", "previous").join(baselines, BLOCK)


def _relative_to_baseline(flow_col: str) -> Column:
    """Divide a flow by the baseline, rounding off floating-point noise from summation order."""
    return F.round(zeroifnull(try_divide(flow_col, "baseline")), 6)


def _feature_columns() -> dict[str, Column]:
    return {
        "previous_demand": _relative_to_baseline("previous"),
        "closing_flow": _relative_to_baseline(f"closing.{_STEAM}"),
        "closing_state": col("closing")[STATE],
        "closing_level": col("closing.nivel"),
        "closing_brix": col("closing.brix"),
        "closing_age": seconds_between(col("closing")[TIME], "hour_start"),
    }


def train_steam_forecast(demand: DataFrame, model_path: str) -> None:
    """Save each block's mean demand and a random forest trained on all consecutive hour pairs."""
    baselines = demand.groupBy(BLOCK).agg(avg("actual").alias("baseline"))
    baselines.write.parquet(files.join(model_path, "baselines"))
    features = _feature_columns()
    joined = _build_next_hour_inputs(demand, model_path).join(
        demand.drop("closing"), _HOUR_KEY
    )
    train_df = joined.select(
        *alias_columns(features), _relative_to_baseline("actual").alias("label")
    )
    forest = RandomForestRegressor(
        numTrees=10,
        maxDepth=7,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.8",
        seed=0,
    )
    fit_trees(forest, train_df, list(features), model_path)


def forecast_next_hour(demand: DataFrame, model_path: str) -> DataFrame:
    """Return the next hour's `baseline` and `forecast` per row, for blocks seen in training."""
    inputs = _build_next_hour_inputs(demand, model_path)
    predicted = with_prediction(
        inputs, _feature_columns(), RandomForestRegressionModel, model_path
    )
    forecast = col("baseline") * coalesce("prediction", lit(1.0))
    return predicted.select(*_HOUR_KEY, "baseline", forecast.alias("forecast"))


def steam_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = SEASON_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Return each vessel's hour-ahead steam flow forecast alongside the actual flow.

    The model is trained on the hours before the cutoff and forecasts the remaining hours.
    """
    demand = materialize(hourly_demand(read_table(spark, data_dir, "pan_raw")))
    is_before_cutoff = col("hour_start") < timestamp(cutoff)
    model_path = store or make_scratch_path(spark, "steam-forecast")
    train_steam_forecast(demand.filter(is_before_cutoff), model_path)
    holdout_df = demand.filter(~is_before_cutoff).drop("closing")
    return holdout_df.join(forecast_next_hour(demand, model_path), _HOUR_KEY)
