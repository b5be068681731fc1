"""Tests for model accuracy on held-out days and for data leakage from those days."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from panhouse.analytics.batches_sql import BATCH_ROWS
from panhouse.analytics.common_sql import MATCHED_SAMPLES, seconds_between_sql
from panhouse.models import batch_time, soft_sensor, states, steam_forecast
from panhouse.models.store import SEASON_CUTOFF
from panhouse.schemas import MEASURES, RAW, STATE
from tests.comparison import assert_matches_sql, run_sql
from tests.rows import make_reading, table, values

CUTOFF = f"TIMESTAMP '{SEASON_CUTOFF}'"


@pytest.fixture
def altered(odd_dir, tmp_path):
    """Return a function that copies `odd_dir`, replacing the given tables with queries on it."""

    def copy_dataset(**queries: str) -> str:
        for name in ("pan_raw", "lab_samples"):
            rows = run_sql(queries.get(name, f"FROM {name}"), odd_dir)
            pq.write_table(rows, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return copy_dataset


def validate_predictions(
    result_df, prediction_col: str, other_columns_sql: str, data_dir: str
) -> pd.DataFrame:
    """Assert that predictions are finite and other columns match the SQL; return a pandas DataFrame."""
    actual = result_df.toArrow()
    assert_matches_sql(actual.drop_columns(prediction_col), other_columns_sql, data_dir)
    rows = actual.to_pandas()
    assert np.isfinite(rows[prediction_col]).all()
    return rows


def query_scalar(sql: str, data_dir: str) -> float:
    return run_sql(sql, data_dir)[0][0].as_py()


def test_soft_sensor_halves_median_baseline_error(spark, season_dir):
    matched_sql = f"FROM ({MATCHED_SAMPLES}) WHERE id IS NOT NULL AND sampled_at"
    holdout_sql = f"SELECT sample_id, db_number, id AS reading_id, brix_lab {matched_sql} >= {CUTOFF}"
    baseline = query_scalar(
        f"SELECT median(brix_lab) {matched_sql} < {CUTOFF}", season_dir
    )
    result_df = soft_sensor.brix_soft_sensor(spark, season_dir)
    rows = validate_predictions(result_df, "predicted_brix", holdout_sql, season_dir)
    error = (rows["brix_lab"] - rows["predicted_brix"]).abs().median()
    assert error <= 0.5 * (rows["brix_lab"] - baseline).abs().median()


def test_state_classifier_meets_accuracy_and_recall_thresholds(spark, season_dir):
    holdout_sql = f"""
        SELECT id, db_number, estado_batelada FROM pan_raw
        WHERE (estado_batelada BETWEEN 0 AND 7 AND timestamp_utc < {CUTOFF}) IS NOT TRUE"""
    rows = validate_predictions(
        states.state_classifier(spark, season_dir),
        "predicted_state",
        holdout_sql,
        season_dir,
    )
    labelled = rows[rows[STATE].between(0, 7)]
    is_correct = labelled[STATE] == labelled["predicted_state"]
    assert is_correct.mean() >= 0.9
    assert is_correct.groupby(labelled[STATE]).mean().min() >= 0.7


def test_steam_forecast_beats_mean_baseline(spark, season_dir):
    hourly_sql = f"""
        WITH hours AS (
            SELECT db_number, date_trunc('hour', timestamp_utc) AS hour_start,
                avg(vazao_vapor) AS actual
            FROM pan_raw WHERE vazao_vapor BETWEEN 0 AND 50 GROUP BY ALL)
        SELECT *, avg(actual) FILTER (hour_start < {CUTOFF}) OVER block AS baseline
        FROM hours WINDOW block AS (PARTITION BY db_number)
        QUALIFY hour_start >= {CUTOFF} AND baseline IS NOT NULL
            AND hour_start = lag(hour_start) OVER (block ORDER BY hour_start) + INTERVAL 1 HOUR"""
    result_df = steam_forecast.steam_demand_forecast(spark, season_dir)
    rows = validate_predictions(result_df, "forecast", hourly_sql, season_dir)
    errors = rows[["forecast", "baseline"]].sub(rows["actual"], axis=0).abs().mean()
    assert rows["forecast"].min() >= 0
    assert errors["forecast"] <= 0.9 * errors["baseline"]


def test_time_remaining_halves_mean_baseline_error(spark, season_dir):
    progress_sql = f"""
        SELECT id, db_number, {seconds_between_sql("started_at", "timestamp_utc")} / 60 AS elapsed_min,
            {seconds_between_sql("timestamp_utc", "ended_at")} / 60 AS remaining_min
        FROM ({BATCH_ROWS}) WHERE is_complete"""
    training_sql = f"{progress_sql} AND ended_at < {CUTOFF}"
    baseline = query_scalar(
        f"SELECT avg(remaining_min) FROM ({training_sql})", season_dir
    )
    result_df = batch_time.batch_time_remaining(spark, season_dir)
    rows = validate_predictions(
        result_df,
        "predicted_min",
        f"{progress_sql} AND started_at >= {CUTOFF}",
        season_dir,
    )
    error = (rows["remaining_min"] - rows["predicted_min"]).abs().mean()
    assert rows["predicted_min"].min() >= 0
    assert error <= 0.5 * (rows["remaining_min"] - baseline).abs().mean()


def test_holdout_lab_results_do_not_leak_into_predictions(spark, odd_dir, altered):
    relabel_expr = f"if(sampled_at < {CUTOFF}, brix_lab, 60) AS brix_lab"
    altered_dir = altered(
        lab_samples=f"SELECT * REPLACE ({relabel_expr}) FROM lab_samples"
    )
    original_df, altered_df = (
        soft_sensor.brix_soft_sensor(spark, folder) for folder in (odd_dir, altered_dir)
    )
    columns = ("sample_id", "predicted_brix")
    assert values(original_df, *columns) == values(altered_df, *columns)


def test_future_readings_do_not_leak_into_forecast(spark, odd_dir, altered):
    forecasts_df = steam_forecast.steam_demand_forecast(spark, odd_dir)
    hour = values(forecasts_df, "hour_start")[0]
    halve_expr = (
        f"if(timestamp_utc < '{hour}', vazao_vapor, vazao_vapor / 2) AS vazao_vapor"
    )
    altered_dir = altered(
        pan_raw=f"SELECT * REPLACE ({halve_expr}) FROM pan_raw ORDER BY id DESC"
    )
    original_rows, altered_rows = (
        values(result_df.where(f"hour_start = '{hour}'"), "db_number", "forecast")
        for result_df in (
            forecasts_df,
            steam_forecast.steam_demand_forecast(spark, altered_dir),
        )
    )
    assert original_rows and original_rows == altered_rows


def test_saved_classifier_handles_all_null_features(spark, tmp_path):
    training_rows = [
        make_reading(n, nivel=90.0 * (n % 2), estado_batelada=4 + 3 * (n % 2))
        for n in range(20)
    ]
    states.train_state_classifier(table(spark, RAW, training_rows), str(tmp_path))
    scoring_rows = [
        make_reading(1, nivel=0.0),
        make_reading(2, nivel=90.0),
        make_reading(3, **dict.fromkeys(MEASURES)),
    ]
    classified_df = states.classify_states(
        table(spark, RAW, scoring_rows), str(tmp_path)
    )
    predicted = dict(values(classified_df, "id", "predicted_state"))
    assert (predicted[1], predicted[2]) == (4, 7) and predicted[3] in (4, 7)


def test_scoring_without_saved_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        states.classify_states(table(spark, RAW, [make_reading(1)]), str(tmp_path))
