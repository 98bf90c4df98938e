"""Forecast jobs: SQL cross-checks, least squares against NumPy, forest laws."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.plans import export, features, forecast, models, reports
from spendlens.plans import panel as P
from spendlens.sources.tables import load_tables
from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tests.fixtures import series_tables

CASES = [
    ("forecast_features", features.FORECAST_FEATURES_SQL),
    ("forecast_split", features.FORECAST_SPLIT_SQL),
    ("baseline_forecast", features.BASELINE_FORECAST_SQL),
    ("baseline_holdout_metrics", features.BASELINE_HOLDOUT_METRICS_SQL),
    ("next_month_baseline_last_observed", forecast.NEXT_MONTH_BASELINE_LAST_OBSERVED_SQL),
    ("multi_step_baseline_forecast", forecast.MULTI_STEP_BASELINE_FORECAST_SQL),
    ("sql_file_monthly_spend", export.SQL_FILE_MONTHLY_SPEND_SQL),
    ("kpi_export_warehouse", export.KPI_EXPORT_WAREHOUSE_SQL),
    ("kpi_export_local", export.KPI_EXPORT_LOCAL_SQL),
    ("forecast_run", forecast.FORECAST_RUN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck_for(path), sql)


@pytest.fixture(scope="module")
def odd_data(spark, odd_dir):
    return features.prepare(reports.local_panel(load_tables(spark, odd_dir)))


def _matrix(df, cols):
    rows = df.select(*cols, "label").collect()
    x = np.array([[float(r[c]) for c in cols] for r in rows])
    y = np.array([float(r["label"]) for r in rows])
    return x, y


def test_linear_matches_numpy_min_norm(odd_data):
    cols = odd_data.feature_cols
    xtr, ytr = _matrix(odd_data.train, cols)
    mean_x, mean_y = xtr.mean(axis=0), ytr.mean()
    beta, *_ = np.linalg.lstsq(xtr - mean_x, ytr - mean_y, rcond=None)
    intercept = mean_y - mean_x @ beta
    got = forecast.linear_forecast(odd_data).orderBy("department_name").collect()
    test = odd_data.test.orderBy("department_name")
    xte, _ = _matrix(test, cols)
    want = intercept + xte @ beta
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g["pred_linear"] == pytest.approx(w, rel=1e-3, abs=1e-6)


def test_linear_singular_design_is_min_norm():
    # Two perfectly collinear columns: the minimum-norm answer splits the weight evenly.
    x = np.array([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0], [4.0, 8.0]])
    y = np.array([1.0, 2.0, 3.0, 4.0])
    n = len(y)
    data = np.column_stack([x, y])
    means = data.mean(axis=0)
    cov = np.cov(data, rowvar=False, bias=True)
    fit = models.solve_min_norm(n, means, cov, ["a", "b"])
    want, *_ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)
    assert fit.coefficients == pytest.approx(list(want), rel=1e-9)


def test_forest_within_training_range_and_repeatable(odd_data):
    labels = odd_data.train.agg(F.min("label"), F.max("label")).collect()[0]
    first = {r["department_name"]: r["pred_rf"] for r in forecast.forest_forecast(odd_data).collect()}
    second = {r["department_name"]: r["pred_rf"] for r in forecast.forest_forecast(odd_data).collect()}
    assert first == second
    assert all(labels[0] - 1e-9 <= v <= labels[1] + 1e-9 for v in first.values())


def test_comparison_band_and_history_laws(odd_data):
    fitted = forecast.fit_models(odd_data)
    metrics = {r["model"]: r for r in forecast.model_comparison(fitted).collect()}
    base = forecast.baseline_holdout_metrics(odd_data).collect()[0]
    assert set(metrics) == {models.BASELINE, models.LINEAR, models.FOREST}
    assert metrics[models.BASELINE]["mse"] == pytest.approx(base["mse"], rel=1e-12)
    band = forecast.forecast_error_band(fitted).collect()
    errs = {r["err"] for r in band}
    assert len(errs) == 1 and next(iter(errs)) >= 0
    assert all(r["hi"] - r["lo"] == pytest.approx(2 * r["err"]) for r in band)
    hist = forecast.history_with_forecast(fitted).collect()
    per_dept = {}
    for r in hist:
        per_dept.setdefault(r["department_name"], []).append(r)
    for rows in per_dept.values():
        rows.sort(key=lambda r: r["seq"])
        assert rows[-1]["kind"] == "forecast" and all(r["kind"] == "actual" for r in rows[:-1])
        assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))


def test_backtest_last_origin_reproduces_comparison(odd_data):
    fitted = forecast.fit_models(odd_data)
    cmp = {r["model"]: r for r in forecast.model_comparison(fitted).collect()}
    bt = forecast.rolling_origin_backtest(odd_data).where(F.col("origin_month") == F.lit(odd_data.test_month))
    last = {r["model"]: r for r in bt.collect()}
    for model in (models.BASELINE, models.LINEAR, models.FOREST):
        assert last[model]["test_rows"] == cmp[model]["test_rows"]
        assert last[model]["mse"] == pytest.approx(cmp[model]["mse"], rel=1e-6)


@pytest.fixture(scope="module")
def series(spark):
    """Departments A and B, January to July 2024: A spends 10, 20, ..., 70 and B twice that."""
    return P.local_panel(*series_tables(spark))


def test_month_flags_by_hand(series):
    rows = features.month_flags(series)
    assert rows.columns == ["department_name", "month", "month_num", *(f"m_{n}" for n in range(2, 8))]
    assert sorted(tuple(r)[0:1] + tuple(r)[2:] for r in rows.collect()) == [
        (d, m, *(int(m == n) for n in range(2, 8))) for d in "AB" for m in range(1, 8)]


def test_predictions_by_hand(series):
    fitted = forecast.fit_models(features.prepare(series))
    june, labels = dt.date(2024, 6, 1), {"A": 70.0, "B": 140.0}
    # The training rows are April and May; June's flag is 0 there and has no weight.
    x = np.array([[s * (m - 1), s * (m - 2), s * (m - 3), s * (m - 1), m == 4, m == 5] for s in (10, 20) for m in (4, 5)], float)
    y = np.array([s * (m + 1.0) for s in (10, 20) for m in (4, 5)])
    weights = np.linalg.pinv(x - x.mean(axis=0)) @ (y - y.mean())
    forest = {}
    for r in forecast.next_month_predictions(fitted).collect():
        s = 10 if r.department_name == "A" else 20
        assert tuple(r)[:8] == (r.department_name, june, 6.0 * s, 5.0 * s, 5.0 * s, 4.0 * s, 3.0 * s, 4.0 * s)
        want = y.mean() + (np.array([5 * s, 4 * s, 3 * s, 5 * s, 0, 0]) - x.mean(axis=0)) @ weights
        assert r.pred_linear == pytest.approx(want, rel=1e-6) and y.min() <= r.pred_rf <= y.max()
        forest[r.department_name] = r.pred_rf
    low, high = min([*forest.values(), 70.0]), max([*forest.values(), 140.0])
    got = sorted(map(tuple, forecast.test_month_actual_vs_predicted(fitted).collect()))
    assert got == [(d, labels[d], forest[d], labels[d] - forest[d], low, high) for d in "AB"]


def test_latest_month_by_hand(series):
    assert sorted(tuple(r)[1:] for r in reports.latest_month_spend(series).collect()) == [("A", 70.0), ("B", 140.0)]
    gaps = reports.department_monthly_spend_filled(series.where("month(month) IN (1, 4) OR department_name = 'B' AND month(month) = 2"))
    assert sorted((r.department_name, r.month.month, r.total_spend, r.observed) for r in gaps.collect()) == [
        ("A", 1, 10.0, True), ("A", 2, 0.0, False), ("A", 3, 0.0, False), ("A", 4, 40.0, True),
        ("B", 1, 20.0, True), ("B", 2, 40.0, True), ("B", 3, 0.0, False), ("B", 4, 80.0, True)]
