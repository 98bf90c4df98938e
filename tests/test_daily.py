"""The daily run publishes its tables together, and the forecast for the month to come."""

import datetime as dt

import numpy as np
import pytest

from spendlens.plans import daily, kpis, upcoming
from spendlens.plans import features as FE
from spendlens.plans import panel as P
from spendlens.sources.published import published_run, published_table
from spendlens.sources.tables import load_tables
from tests.fixtures import series_tables


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_failed_and_repeated_runs(spark, small_dir, tmp_path, monkeypatch):
    t, store = load_tables(spark, small_dir), str(tmp_path)
    tables = (t.employees, t.departments, t.benefits)
    first_file = t.landing.where(t.landing.file_name == t.landing.agg({"file_name": "min"}).first()[0])
    before = _rows(daily.daily_spend_refresh(spark, t.txns, first_file, *tables, store))
    run = published_run(spark, store)

    def crash(*args, **kwargs):
        raise RuntimeError("interrupted for the test")

    with monkeypatch.context() as patched:
        patched.setattr(kpis, "top_spenders_by_benefit", crash)
        with pytest.raises(RuntimeError):
            daily.daily_spend_refresh(spark, t.txns, t.landing, *tables, store)
    assert published_run(spark, store) == run and _rows(published_table(spark, store, "monthly_kpis")) == before

    after = _rows(daily.daily_spend_refresh(spark, t.txns, t.landing, *tables, store))
    assert after != before and published_run(spark, store) != run
    merged = _rows(published_table(spark, store, "transactions"))
    # Neither the same files again nor a day without files changes anything.
    for landing in (t.landing, t.landing.where("false")):
        assert _rows(daily.daily_spend_refresh(spark, t.txns, landing, *tables, store)) == after
        assert _rows(published_table(spark, store, "transactions")) == merged


def test_upcoming_month(spark, tmp_path):
    txns, employees, departments = series_tables(spark)
    panel = P.local_panel(txns, employees, departments)
    rows = upcoming.upcoming_month_forecast(spark, panel, str(tmp_path)).collect()
    assert sorted((r.department_name, r.base_month, r.forecast_month, r.total_spend, r.pred_baseline_mean_lags3) for r in rows) == [
        ("A", dt.date(2024, 7, 1), dt.date(2024, 8, 1), 70.0, 50.0), ("B", dt.date(2024, 7, 1), dt.date(2024, 8, 1), 140.0, 100.0)]
    # Least squares over the six labelled rows, April to June; July has a month flag of its own.
    lags = lambda m, s: [s * (m - 1), s * (m - 2), s * (m - 3), s * (m - 1)]
    flags = lambda m: [float(m == k) for k in range(2, 8)]
    x = np.array([lags(m, s) + flags(m) for s in (10, 20) for m in (4, 5, 6)])
    y = np.array([s * (m + 1.0) for s in (10, 20) for m in (4, 5, 6)])
    weights = np.linalg.pinv(x - x.mean(axis=0)) @ (y - y.mean())
    for r, s in zip(sorted(rows), (10, 20)):
        want = y.mean() + (np.array(lags(7, s) + flags(7)) - x.mean(axis=0)) @ weights
        assert r.pred_linear == pytest.approx(want, rel=1e-6) and 50 <= r.pred_rf <= 140
    written = spark.read.option("header", "true").csv(str(tmp_path / "forecast"))
    assert written.columns[:3] == ["department_name", "base_month", "forecast_month"] and written.count() == 2


def test_upcoming_month_needs_labelled_rows(spark, tmp_path):
    txns, employees, departments = series_tables(spark)
    panel = P.local_panel(txns, employees, departments).where("month < '2024-05-01'")
    with pytest.raises(FE.EmptyTrainingSet):
        upcoming.upcoming_month_forecast(spark, panel, str(tmp_path))
