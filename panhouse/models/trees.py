"""Train, save and apply Spark ML tree models on named numeric features."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.util import MLReadable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit

from panhouse.functions.columns import alias_columns
from panhouse.functions.measures import INSTRUMENT_RANGES, plausible_or_null
from panhouse.models.store import load_model_card, save_model_card
from panhouse.sources import files
from panhouse.sources.scratch import materialize, scratch_scope

# Sentinel for null features. It is below every real value, so a tree split can isolate it.
_MISSING_VALUE = -1e6
_EXAMPLES_PER_TASK = 5_000
_MAX_TASKS = 10_000


def bin_sensor(sensor: str, num_bins: int) -> Column:
    """Return the value's equal-width bin index in the sensor's range, or null if out of range."""
    low, high = INSTRUMENT_RANGES[sensor]
    return floor((plausible_or_null(sensor) - low) * (num_bins / (high - low)))


def _with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    imputed = {
        f"_input_{name}": coalesce(value.cast("double"), lit(_MISSING_VALUE))
        for name, value in features.items()
    }
    assembler = VectorAssembler(inputCols=list(imputed), outputCol="features")
    return assembler.transform(df.select("*", *alias_columns(imputed)))


def fit_trees(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str], model_path: str
) -> None:
    """Fit the estimator to `label` and save the model. With no training rows, save only the card.

    The data is first repartitioned and sorted by all columns, so training is deterministic
    regardless of storage layout or task retries.
    """
    spark = train_df.sparkSession
    with scratch_scope(spark):
        persisted = materialize(train_df)
        count = persisted.count()
        if count:
            num_partitions = min(count // _EXAMPLES_PER_TASK + 1, _MAX_TASKS)
            columns = persisted.columns
            ordered = persisted.repartition(
                num_partitions, *columns
            ).sortWithinPartitions(*columns)
            model = estimator.fit(
                _with_features(ordered, {name: col(name) for name in features})
            )
            model.save(files.join(model_path, "trees"))
    save_model_card(
        spark,
        model_path,
        kind=type(estimator).__name__,
        inputs=list(features),
        examples=count,
    )


def with_prediction(
    df: DataFrame,
    features: Mapping[str, Column],
    model_class: type[MLReadable],
    model_path: str,
) -> DataFrame:
    """Add the saved model's `prediction` column, which is null if there was no training data."""
    card = load_model_card(df.sparkSession, model_path)
    if card["inputs"] != list(features):
        raise ValueError(
            f"the model at {model_path} was fitted on the inputs {card['inputs']}"
        )
    if not card["examples"]:
        return df.withColumn("prediction", lit(None).cast("double"))
    model = model_class.load(files.join(model_path, "trees"))
    return model.transform(_with_features(df, features)).select(
        *df.columns, "prediction"
    )
