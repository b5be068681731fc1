"""Tests that compare models with a well-defined optimum against NumPy reference fits."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from panhouse.analytics.common_sql import MATCHED_SAMPLES
from panhouse.functions.measures import INSTRUMENT_RANGES
from panhouse.models import anomalies, calibration, regimes, steam_baseline
from panhouse.schemas import BLOCK, DOUBLE, LONG, RAW, STATE, build_schema
from tests.comparison import run_sql
from tests.rows import make_timestamp, make_reading, table, values


def build_range_predicate(*sensors: str) -> str:
    return " AND ".join(
        "{} BETWEEN {} AND {}".format(s, *INSTRUMENT_RANGES[s]) for s in sensors
    )


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5).sum()


def compute_min_huber_loss(online: np.ndarray, lab: np.ndarray) -> float:
    """Return the Huber loss of an IRLS fit run for far more iterations than is practical on Spark."""
    design = np.column_stack([np.ones(len(online)), online - online.mean()])
    weights = np.ones(len(online))
    for _ in range(3000):
        weighted = design.T * weights
        residuals = lab - design @ np.linalg.solve(weighted @ design, weighted @ lab)
        weights = 1 / np.maximum(np.abs(residuals), 1)
    return huber_loss(residuals)


def assert_minimal_loss(fits: list, pairs: pd.DataFrame) -> None:
    blocks = {b: rows for b, rows in pairs.groupby(BLOCK) if len(rows) >= 5}
    blocks = {b: rows for b, rows in blocks.items() if rows["online"].nunique() > 1}
    assert blocks and sorted(fit[BLOCK] for fit in fits) == sorted(blocks)
    for fit in fits:
        online, lab = blocks[fit[BLOCK]][["online", "brix_lab"]].to_numpy().T
        assert fit.pairs == len(lab)
        recomputed_loss = huber_loss(lab - fit.intercept - fit.slope * online)
        assert fit.loss == pytest.approx(recomputed_loss, rel=1e-9, abs=1e-9)
        assert fit.loss <= compute_min_huber_loss(online, lab) * (1 + 1e-9) + 1e-9


def test_calibration_minimizes_huber_loss(spark, data_dir):
    pairs_sql = f"""
        SELECT db_number, brix AS online, brix_lab FROM ({MATCHED_SAMPLES})
        WHERE isfinite(brix_lab) AND brix BETWEEN 50 AND 100"""
    fits = calibration.robust_brix_calibration(spark, data_dir).collect()
    assert_minimal_loss(fits, run_sql(pairs_sql, data_dir).to_pandas())


def test_calibration_handles_exact_fits_and_high_outlier_rates(spark):
    rng, blocks = np.random.default_rng(0), []
    cases = product((4, 5, 6, 60), (0, 0.5, 50), (0, 0.2, 0.5))
    for block, (size, noise_std, outlier_rate) in enumerate(cases):
        online = rng.choice([60.0, 70.0, 70.5, 95.0], size)
        outlier_factors = np.where(
            rng.random(size) < outlier_rate, rng.choice([0.1, 10], size), 1
        )
        lab = (1.02 * online - 1 + rng.normal(0, noise_std, size)) * outlier_factors
        blocks.append(pd.DataFrame({BLOCK: block, "online": online, "brix_lab": lab}))
    pairs = pd.concat(blocks, ignore_index=True).reset_index(names="sample_id")
    schema = build_schema(
        sample_id=LONG, db_number=LONG, online=DOUBLE, brix_lab=DOUBLE
    )
    fits_df = calibration.fit_huber_lines(
        table(spark, schema, pairs.to_dict("records"))
    )
    assert_minimal_loss(fits_df.collect(), pairs)


def test_steam_baseline_matches_least_squares_fit(spark, data_dir):
    growth_sql = f"""
        SELECT *, timestamp_utc::DATE AS data, 1.0::DOUBLE AS one FROM pan_raw
        WHERE estado_batelada = 4 AND {build_range_predicate("vazao_vapor", "vazao_alimentacao", "nivel")}
        QUALIFY count(*) OVER (PARTITION BY db_number) >= 20"""
    expected = {}
    for block, rows in run_sql(growth_sql, data_dir).to_pandas().groupby(BLOCK):
        design = rows[["one", "vazao_alimentacao", "nivel"]]
        fitted = design @ np.linalg.lstsq(design, rows["vazao_vapor"])[0]
        expected |= {
            (block, day): flows.mean() for day, flows in fitted.groupby(rows["data"])
        }
    actual = steam_baseline.steam_baseline_model(spark, data_dir).collect()
    assert expected
    assert {row[:2]: row.expected_mean for row in actual} == pytest.approx(
        expected, rel=1e-9
    )


def test_steam_baseline_handles_constant_and_collinear_features(spark, tmp_path):
    feature_fns = {101: lambda n: (0.1 * n, 0.3 * n), 102: lambda n: (0.1, n + 0.0)}
    rows = [
        make_reading(
            n,
            make_timestamp(days=n),
            block,
            vazao_vapor=n + 1.0,
            vazao_alimentacao=feed,
            nivel=level,
        )
        for block, n in product(feature_fns, range(20))
        for feed, level in [feature_fns[block](n)]
    ]
    growth_df = table(spark, RAW, rows)
    model_path = str(tmp_path / "model")
    steam_baseline.fit_steam_baseline(growth_df, model_path)
    ratios = values(
        steam_baseline.compare_with_baseline(growth_df, model_path), "steam_ratio"
    )
    assert ratios == pytest.approx([1.0] * 40)


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    finite_predicate = " AND ".join(f"isfinite({name})" for name in anomalies.SENSORS)
    readings = run_sql(f"FROM pan_raw WHERE {finite_predicate}", data_dir).to_pandas()
    expected = {}
    for _, rows in readings.set_index("id").groupby([BLOCK, STATE]):
        points = rows[list(anomalies.SENSORS)]
        is_eligible = len(points) >= 30 and points.nunique().min() > 1
        if is_eligible and np.linalg.det(points.corr()) >= 1e-6:
            deviations = points - points.mean()
            scores = (deviations * np.linalg.solve(points.cov(), deviations.T).T).sum(
                axis=1
            )
            expected |= scores[scores > anomalies.ANOMALY_THRESHOLD].to_dict()
    actual = values(anomalies.multivariate_anomalies(spark, data_dir), "id", "score")
    assert expected and dict(actual) == pytest.approx(expected, rel=1e-7)


def test_regimes_converge_with_lower_inertia_than_brix_quantile_bins(spark, season_dir):
    valid_sql = f"FROM pan_raw WHERE {build_range_predicate(*regimes.SENSORS)} ORDER BY brix, id"
    points = (
        run_sql(valid_sql, season_dir)
        .to_pandas()
        .set_index("id")[list(regimes.SENSORS)]
    )
    points = (points - points.mean()) / points.std(ddof=0)
    actual = regimes.operating_regimes(spark, season_dir).toPandas().set_index("id")
    assert sorted(actual.index) == sorted(points.index) and set(
        actual["regime"]
    ) == set(range(6))

    actual = actual.loc[points.index]
    centroids = points.groupby(actual["regime"]).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), actual["regime"]]
    assert np.allclose(actual["distance"], assigned_distances, rtol=1e-9)
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.98
    bin_means = points.groupby(np.arange(len(points)) * 6 // len(points)).transform(
        "mean"
    )
    assert (assigned_distances**2).sum() <= 0.7 * (
        (points - bin_means) ** 2
    ).to_numpy().sum()


def test_identical_readings_form_single_regime(spark, tmp_path):
    raw_df = table(
        spark, RAW, [make_reading(1), make_reading(2), make_reading(3, brix=-999.0)]
    )
    regimes.fit_regimes(raw_df, str(tmp_path))
    actual_df = regimes.assign_regimes(raw_df, str(tmp_path))
    assert values(actual_df, "id", "regime", "distance") == [(1, 0, 0.0), (2, 0, 0.0)]
