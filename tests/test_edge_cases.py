"""Profile differences and exact feature and metric values on small invented tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendlens.plans import features, forecast, kpis
from spendlens.plans import panel as P
from tests.fixtures import profile_tables, series_tables


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def prof(spark):
    return profile_tables(spark)


def test_warehouse_monthly_keeps_null_groups(prof):
    txns, emp, dept, _ = prof
    out = kpis.monthly_department_spend(txns, emp, dept)
    got = {(r["month"], r["department_name"]): (r["total_spend"], r["share_pct"]) for r in out.collect()}
    jan = dt.date(2024, 1, 1)
    assert len(got) == 7
    assert got[(jan, "Logística")] == (60.0, 60.0)
    assert got[(jan, "Legal")] == (30.0, 30.0)
    assert got[(jan, None)] == (10.0, 10.0)
    assert got[(dt.date(2024, 2, 1), "Legal")] == (None, None)
    assert got[(dt.date(2024, 2, 1), "Logística")] == (20.01, 100.0)
    assert got[(None, "Legal")] == (5.0, 100.0)


def test_file_job_monthly_drops_missing_keys(prof):
    txns, emp, dept, _ = prof
    out = kpis.monthly_department_spend_local(txns, emp, dept)
    got = rows(out, "month", "department_name", "total_spend")
    assert len(got) == 5
    assert (dt.date(2024, 2, 1), "Legal", 0.0) in got
    assert all(m is not None and n is not None for m, n, _ in got)
    assert sum(t for _, _, t in got) == pytest.approx(150.0)


def test_leaderboards_rank_versus_number(prof):
    txns, emp, _, ben = prof
    ranked = {r["employee_id"]: (r["pos"], r["total_spend"]) for r in kpis.top_spenders_by_benefit(txns, emp, ben).collect()}
    numbered = {r["employee_id"]: (r["pos"], r["total_spend"])
                for r in kpis.top_spenders_by_benefit_local(txns, emp, ben).collect()}
    assert {k: v[0] for k, v in ranked.items()} == {1: 1, 2: 1, 3: 3, 4: 4}
    assert {k: v[0] for k, v in numbered.items()} == {1: 1, 2: 2, 3: 3, 4: 4}
    assert ranked[3][1] == numbered[3][1] == 35.0


def test_moving_averages_round_half_up_and_skip_gaps(prof):
    txns, emp, dept, _ = prof
    wh = kpis.department_moving_average(txns, emp, dept).where(F.col("department_name") == "Logística")
    assert [r["moving_avg_3m"] for r in wh.orderBy("month").collect()] == [60.0, 40.01, 40.0]
    loc = kpis.local_moving_average(txns, emp, dept).where(F.col("department_name") == "Logística")
    assert [r["moving_avg_3m"] for r in loc.orderBy("month").collect()] == pytest.approx([60.0, 40.005, 40.0])


def test_calendar_average_counts_gaps_as_zero(prof):
    txns, emp, dept, _ = prof
    cal = kpis.department_moving_average_calendar(txns, emp, dept).where(F.col("department_name") == "Logística")
    got = [r["moving_avg_3m"] for r in cal.orderBy("month").collect()]
    assert got == pytest.approx([20.0, 80.01 / 3, 39.99 / 3])


@pytest.fixture(scope="module")
def series(spark):
    txns, emp, dept = series_tables(spark)
    return features.prepare(P.local_panel(txns, emp, dept))


def test_series_features_and_split(series):
    assert series.feature_cols == ["lag_1", "lag_2", "lag_3", "moving_avg_3m",
                                   "m_2", "m_3", "m_4", "m_5", "m_6", "m_7"]
    assert series.train.count() == 4 and series.test.count() == 2
    a = series.test.where(F.col("department_name") == "A").collect()[0]
    assert (a["lag_1"], a["lag_2"], a["lag_3"], a["moving_avg_3m"], a["label"]) == (50.0, 40.0, 30.0, 50.0, 70.0)


def test_series_baseline_metrics(series):
    m = forecast.baseline_holdout_metrics(series).collect()[0]
    assert m["test_rows"] == 2
    assert m["mse"] == pytest.approx(2250.0)
    assert m["rmse"] == pytest.approx(47.4342, rel=1e-5)
    assert m["mape_pct"] == pytest.approx(42.8571, rel=1e-5)
    assert m["r2"] == pytest.approx(-0.8367, rel=1e-4)
    resid = forecast.baseline_forecast(series).select(
        F.col("label"), F.col("pred_baseline").alias("pred_rf"))
    assert forecast.residual_sigma(resid) == pytest.approx(21.2132, rel=1e-5)


def test_empty_training_set_fails_clearly(spark):
    txns, emp, dept = series_tables(spark)
    short = txns.where(F.col("txn_date") < F.lit("2024-06-01").cast("date"))
    with pytest.raises(features.EmptyTrainingSet):
        features.prepare(P.local_panel(short, emp, dept))


def test_parse_date_lenient_and_strict(spark):
    from spendlens.functions import parse_date
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("31/12/2024",), ("n/a",)], "s string")
    assert [r[0] for r in df.select(parse_date("s")).collect()] == [dt.date(2024, 2, 29), None, None, None]
    with pytest.raises(Exception):
        df.select(parse_date("s", strict=True)).collect()
