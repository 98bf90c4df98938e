"""Budget, limits, drivers, changes and level shifts: against plain SQL, and by hand on rows made up for the tests."""

import datetime as dt
from fractions import Fraction
from itertools import combinations
from math import log

import pytest

from spendlens import jobs
from spendlens.plans import changes, planning
from spendlens.sources.tables import BENEFIT_SCHEMA, DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA, TXN_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tests.fixtures import d, money, series_tables

CASES = {"annual_budget_plan": planning.ANNUAL_BUDGET_PLAN_SQL,
         "benefit_limit_simulation": planning.BENEFIT_LIMIT_SIMULATION_SQL,
         "spend_growth_drivers": changes.SPEND_GROWTH_DRIVERS_SQL,
         "published_spend_changes": changes.PUBLISHED_SPEND_CHANGES_SQL}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck_for(path), CASES[name])


def people(spark):
    """Employee 1 stands twice in Sales, 2 once; 3 has no department."""
    return (spark.createDataFrame([(i, "E", k, None, None, None) for i, k in ((1, 1), (1, 1), (2, 1), (3, 9))], EMPLOYEE_SCHEMA),
            spark.createDataFrame([(1, "Sales", None)], DEPARTMENT_SCHEMA))


def txns(spark, *rows):
    """Rows of id, employee, day, amount and the month of 2025 in which they were loaded."""
    return spark.createDataFrame([(i, e, 1, d(day), money(a), dt.datetime(2025, m, 1), None) for i, e, day, a, m in rows], TXN_SCHEMA)


def test_budget_by_hand(spark):
    # A spent 10, 20, ..., 70 in January to July 2024; from May on, last year is May 2023 to April 2024.
    rows = planning.annual_budget_plan(*series_tables(spark), before="2024-05-01").where("department_name = 'A'").collect()
    assert {(r.month.month, r.base_spend, r.growth) for r in rows} == {
        (m, 10.0 * m if m < 5 else 0.0, 1.0) for m in range(1, 13)}
    # A year later: 50 + 60 + 70 after 10 + 20 + 30 + 40.
    rows = planning.annual_budget_plan(*series_tables(spark), before="2025-05-01").where("department_name = 'B'").collect()
    assert len(rows) == 12 and sum(r.planned_spend for r in rows) == pytest.approx(360 * 1.8)


def test_limits_by_hand(spark):
    benefits = spark.createDataFrame([(1, "Meals", None)], BENEFIT_SCHEMA)
    log_ = txns(spark, *((i, i, "2024-01-05", str(i), 1) for i in range(1, 5)), (9, 4, "2024-02-05", "10", 1))
    rows = planning.benefit_limit_simulation(log_, benefits, levels=(50, 80, 100)).orderBy("level").collect()
    assert [tuple(r) for r in rows] == [("Meals", 50, 3.0, 4, 1, 8.0, 40.0), ("Meals", 80, 4.0, 4, 1, 6.0, 30.0),
                                        ("Meals", 100, 10.0, 4, 0, 0.0, 0.0)]


def test_drivers_by_hand(spark):
    log_ = txns(spark, (1, 2, "2024-03-01", "10", 1), (2, 2, "2025-03-01", "30", 1), (3, 1, "2025-04-01", "5", 1),
                (4, 3, "2025-04-01", "99", 1), (5, 2, "2025-04-01", None, 1))
    row, = changes.spend_growth_drivers(log_, *people(spark)).collect()
    # Employee 1 counts twice: 3 purchases of 40 in all by 2 users, after 1 of 10 by 1.
    assert tuple(row) == ("Sales", 10.0, 40.0, 1, 2, 10.0, 10.0, pytest.approx(10.0))


def test_changes_by_hand(spark):
    log_ = txns(spark, (1, 2, "2024-03-01", "10", 1), (1, 2, "2024-04-01", "12", 5), (2, 1, "2024-03-09", "3", 6),
                (3, 2, "2024-05-01", "7", 1), (4, 2, "2024-06-01", "8", 9))
    got = changes.published_spend_changes(log_, *people(spark)).orderBy("month").collect()
    assert [tuple(r)[2:] for r in got] == [(10.0, 6.0, -10.0, 6.0), (0.0, 0.0, 12.0, 12.0)]
    same = changes.published_spend_changes(log_, *people(spark), "2025-07-01 00:00:00", "2025-07-01 00:00:00")
    assert same.isEmpty()
    with pytest.raises(ValueError, match="before the first"):
        changes.published_spend_changes(log_, *people(spark), "2025-07-01 00:00:00", "2025-01-01 00:00:00")


def plain_cuts(values):
    """Try every way to cut a series."""
    n = len(values)
    penalty = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / Fraction(n - 1) * Fraction(log(n))
    tried = []
    for count in range(n // 3):
        for cuts in combinations(range(3, n - 2), count):
            parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if min(map(len, parts)) >= 3:
                cost = sum(sum((v - Fraction(sum(p), len(p))) ** 2 for v in p) for p in parts)
                tried.append((cost + count * penalty, count, cuts))
    return min(tried)[2]


@pytest.mark.parametrize("values", [
    [5] * 8, [1, 1, 1, 9, 9, 9], [1, 2, 1, 9, 8, 9, 9, 1, 1, 2, 1], [0, 0, 0, 5, 5, 5, 0, 0, 0, 5, 5, 5], list(range(13)),
    [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8], [1, 2, 3, 4, 5]])
def test_cuts_match_every_way_to_cut(values):
    values = [Fraction(v) for v in values]
    want = plain_cuts(values) if len(values) >= 6 else ()
    assert changes.best_cuts(values) == want == changes.best_cuts([v * 7 for v in values])


def test_shifts_by_hand(spark):
    log_ = txns(spark, *((m, 2, f"2024-{m:02}-05", "10" if m < 5 else "50", 1) for m in range(1, 11)))
    rows = changes.spend_level_shifts(log_, *people(spark)).collect()
    assert [tuple(r) for r in rows] == [("Sales", dt.date(2024, 5, 1), 10.0, 50.0)]


@pytest.mark.parametrize("months", [10, 4])
def test_steady_or_short_series_have_no_shift(spark, months):
    log_ = txns(spark, *((m, 2, f"2024-{m:02}-05", "10", 1) for m in range(1, months + 1)))
    assert changes.spend_level_shifts(log_, *people(spark)).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_shifts_of_every_department(spark, request, folder):
    path = request.getfixturevalue(folder)
    series = {}
    for r in sorted(jobs.monthly_department_spend_local(spark, path).collect(), key=lambda r: r.month):
        if dt.date(2000, 1, 1) <= r.month < dt.date(2025, 9, 1):
            series.setdefault(r.department_name, []).append((r.month, Fraction(str(r.total_spend))))
    want = {(name, rows[c][0]) for name, rows in series.items() for c in changes.best_cuts([v for _, v in rows])}
    assert {(r.department_name, r.shift_month) for r in jobs.spend_level_shifts(spark, path).collect()} == want
