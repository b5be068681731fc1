"""Multivariate anomaly detection: unusual combinations of measures that may each look normal.

A reading's score is its squared Mahalanobis distance from the mean of its block and batch state.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    isnotnull,
    least,
    pandas_udf,
)

from panhouse.functions.columns import alias_columns
from panhouse.functions.measures import is_finite
from panhouse.operators.lookups import join_lookup
from panhouse.schemas import BLOCK, STATE, TIME
from panhouse.sources.dataset import read_table
from panhouse.sources.scratch import make_scratch_path

SENSORS = ("temperatura", "pressao_vacuo", "brix", "nivel")

# Normal data exceeds this score once in a thousand readings (chi-squared, 4 degrees of freedom).
ANOMALY_THRESHOLD = 18.47

_PHASE_KEYS = [BLOCK, STATE]


def _filter_complete_readings(raw: DataFrame) -> DataFrame:
    return raw.where(isnotnull(STATE) & least(*map(is_finite, SENSORS)))


def _whitening_matrix(covariance_col: str, min_determinant: float) -> Column:
    """Return the Cholesky whitening matrix, or null if the measures are nearly collinear."""

    def invert_cholesky(rows: np.ndarray) -> list[list[float]] | None:
        matrix = np.stack(rows)
        stddevs = np.sqrt(np.diag(matrix))
        correlation = matrix / np.outer(stddevs, stddevs)
        if not np.linalg.det(correlation) >= min_determinant:
            return None
        return (np.linalg.inv(np.linalg.cholesky(correlation)) / stddevs).tolist()

    @pandas_udf("array<array<double>>")
    def compute_whitening(covariances: pd.Series) -> pd.Series:
        return covariances.map(invert_cholesky)

    return compute_whitening(covariance_col)


def fit_normal_operation(
    raw: DataFrame,
    model_path: str,
    min_readings: int = 30,
    min_determinant: float = 1e-6,
) -> None:
    """Save the `mean`, `covariance` and `whitening` matrix of each block and state.

    Groups with fewer than `min_readings` complete readings or a constant measure are skipped.
    """
    pairwise_cov = {
        frozenset(pair): covar_samp(*pair)
        for pair in combinations_with_replacement(SENSORS, 2)
    }
    covariance = array(
        *(array(*(pairwise_cov[frozenset((a, b))] for b in SENSORS)) for a in SENSORS)
    )
    group_stats = (
        _filter_complete_readings(raw)
        .groupBy(*_PHASE_KEYS)
        .agg(
            count("*").alias("group_rows"),
            least(*(F.min(name) < F.max(name) for name in SENSORS)).alias("all_vary"),
            array(*map(avg, SENSORS)).alias("mean"),
            covariance.alias("covariance"),
        )
    )
    eligible = group_stats.where(col("all_vary") & (col("group_rows") >= min_readings))
    fitted = eligible.withColumn(
        "whitening", _whitening_matrix("covariance", min_determinant)
    )
    fitted.drop("all_vary").write.parquet(model_path)


def find_anomalies(
    raw: DataFrame, model_path: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the readings that score above `threshold`. Scoring uses native column expressions."""
    model_columns, squared_terms = {}, []
    for row, sensor in enumerate(SENSORS):
        weights = {f"weight_{row}_{name}": name for name in SENSORS[: row + 1]}
        model_columns[f"{sensor}_mean"] = col("mean")[row]
        model_columns |= {
            weight: col("whitening")[row][index] for index, weight in enumerate(weights)
        }
        terms = [
            col(w) * (col(name) - col(f"{name}_mean")) for w, name in weights.items()
        ]
        squared_terms.append(sum(terms) ** 2)
    # The arrays are unpacked before the join, once per group rather than once per reading.
    saved_model = raw.sparkSession.read.parquet(model_path).where(
        isnotnull("whitening")
    )
    model = saved_model.select(
        *_PHASE_KEYS, "group_rows", *alias_columns(model_columns)
    )
    return (
        join_lookup(_filter_complete_readings(raw), model, _PHASE_KEYS, spread_by="id")
        .select(
            "id", *_PHASE_KEYS, TIME, "group_rows", sum(squared_terms).alias("score")
        )
        .where(col("score") > threshold)
    )


def multivariate_anomalies(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Fit the joint distribution of four measures per vessel and state, and return the outliers."""
    raw = read_table(spark, data_dir, "pan_raw")
    model_path = store or make_scratch_path(spark, "normal-operation")
    fit_normal_operation(raw, model_path)
    return find_anomalies(raw, model_path)
