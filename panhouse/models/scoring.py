"""Scoring functions that apply a saved model to new raw readings, keyed by query name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from panhouse.models.anomalies import find_anomalies
from panhouse.models.batch_time import batch_progress, predict_time_remaining
from panhouse.models.regimes import assign_regimes
from panhouse.models.soft_sensor import estimate_brix
from panhouse.models.states import classify_states
from panhouse.models.steam_baseline import compare_with_baseline, filter_growth_readings
from panhouse.models.steam_forecast import forecast_next_hour, hourly_demand

SCORERS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "brix_soft_sensor": estimate_brix,
    "state_classifier": classify_states,
    "steam_demand_forecast": lambda raw, path: forecast_next_hour(
        hourly_demand(raw), path
    ),
    "batch_time_remaining": lambda raw, path: predict_time_remaining(
        batch_progress(raw), path
    ),
    "steam_baseline_model": lambda raw, path: compare_with_baseline(
        filter_growth_readings(raw), path
    ),
    "operating_regimes": assign_regimes,
    "multivariate_anomalies": find_anomalies,
}
