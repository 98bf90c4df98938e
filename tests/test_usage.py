"""Outliers, use by role and reconciliation: against plain SQL, and by hand on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from spendlens import jobs
from spendlens.operators.quantiles import exact_quartiles
from spendlens.plans import daily, kpis, reconciliation, usage
from spendlens.sources.tables import BENEFIT_SCHEMA, DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA, TXN_SCHEMA, load_tables
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = {"outlier_spenders": usage.OUTLIER_SPENDERS_SQL, "benefit_use_by_role": usage.BENEFIT_USE_BY_ROLE_SQL,
         "spend_reconciliation": reconciliation.SPEND_RECONCILIATION_SQL, "daily_spend_refresh": daily.DAILY_SPEND_REFRESH_SQL}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck_for(path), CASES[name])


@pytest.mark.parametrize("values, q1, q3", [
    ([1], 1, 1), ([1, 2], 1.25, 1.75), ([4, 1, 3, 2], 1.75, 3.25), ([5, 1, 2, 4, 3], 2, 4), ([7] * 9 + [1], 7, 7),
    (range(100), 24.75, 74.25)])
def test_quartiles(spark, values, q1, q3):
    rows = [(g, Decimal(v), i) for g in ("a", None) for i, v in enumerate(values)] + [("a", None, 0), ("b", None, 0)]
    df = spark.createDataFrame(rows, "g string, v decimal(18,2), i int")
    got = {r["g"]: (float(r["q1_x4"]) / 4, float(r["q3_x4"]) / 4) for r in exact_quartiles(df, "g", "v", ["i"]).collect()}
    assert got == {"a": (q1, q3), None: (q1, q3)}


def tables(spark):
    day, loaded = dt.date(2024, 1, 9), dt.datetime(2024, 1, 10)
    employees = [(1, "Ann", 1, "Clerk", None, None), (1, "Ann", 1, "Clerk", None, None), (2, "Bo", 1, "Clerk", None, None),
                 (3, "Cy", 9, "Clerk", None, None), (4, "Di", 1, None, None, None)]
    txns = [(1, 1, 1, day, Decimal("10.00"), loaded, None), (2, 2, 1, day, Decimal("0.05"), loaded, None),
            (3, 3, 1, day, Decimal("4.00"), loaded, None), (4, 8, 1, day, Decimal("2.00"), loaded, None),
            (5, None, 1, day, Decimal("1.00"), loaded, None), (6, 2, 1, day, None, loaded, None),
            (1, 1, 1, day, Decimal("30.00"), loaded + dt.timedelta(1), None)]
    return (spark.createDataFrame(txns, TXN_SCHEMA), spark.createDataFrame(employees, EMPLOYEE_SCHEMA),
            spark.createDataFrame([(1, "Legal", None)], DEPARTMENT_SCHEMA), spark.createDataFrame([(1, "Meals", None)], BENEFIT_SCHEMA))


def test_repeated_employee_rows_raise_spend_but_not_users(spark):
    txns, employees, departments, benefits = tables(spark)
    rows = usage.benefit_use_by_role(txns, employees, departments, benefits).collect()
    assert [tuple(r) for r in rows] == [("Legal", "Clerk", "Meals", 2, 2, 100.0, 80.05, 40.03)]


def test_reconciliation_by_hand(spark):
    txns, employees, departments, _ = tables(spark)
    row = reconciliation.spend_reconciliation(txns, employees, departments).first()
    assert tuple(row)[1:] == (47.05, 3.0, 4.0, 40.0, 80.05, 20.0)


def test_reconciliation_laws(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    total = lambda df: {r[0]: r[1] or 0 for r in df.groupBy("month").sum("total_spend").collect()}
    all_rows = total(kpis.monthly_department_spend(t.txns, t.employees, t.departments))
    current = total(kpis.monthly_department_spend_current(t.txns, t.employees, t.departments))
    for r in reconciliation.spend_reconciliation(t.txns, t.employees, t.departments).collect():
        assert r.stored_spend - r.no_employee - r.no_department + r.multiplied == pytest.approx(r.kpi_spend, abs=0.005)
        assert r.kpi_spend == pytest.approx(all_rows.get(r.month, 0), abs=0.005)
        assert r.kpi_spend - r.outdated == pytest.approx(current.get(r.month, 0), abs=0.005)
