"""Cases with expected values worked out by hand; all rows are made up for the tests."""

import datetime as dt

import pytest

from spendlens.plans import refresh, reports
from spendlens.sources.landing import classify_lines

T0 = dt.datetime(2024, 11, 1)


def test_pivot_names_differing_in_case_or_with_marks(spark):
    panel = spark.createDataFrame([("2024-01", "Sales", 1), ("2024-01", "sales", 2), ("2024-02", "a.`b", 3)],
                                  "month string, department_name string, total int")
    panel = panel.selectExpr("month", "department_name", "CAST(total AS DECIMAL(18,2)) AS total")
    wide = reports.monthly_spend_pivot(panel)
    assert wide.columns == ["month", "Sales", "a.`b", "sales (2)"]
    assert sorted(map(tuple, wide.collect())) == [("2024-01", 1.0, None, 2.0), ("2024-02", None, 3.0, None)]


@pytest.mark.parametrize("line, reason", [
    ("1;2;3;2024-01-05;10.00\r", None), ("1;2;3;2024-01-05;10.00\r\r", "amount"), ("1\r;2;3;2024-01-05;10.00", "txn_id"),
    ("1;2;3;2024-01-05;10.00\n", "amount"), ("1;2;3;2024-01-05\n;10.00", "txn_date")])
def test_line_ends_inside_fields_are_rejected(spark, line, reason):
    rows = [(1, "f", T0, 1, "txn_id;employee_id;benefit_id;txn_date;amount"), (2, "f", T0, 2, line)]
    landing = spark.createDataFrame(rows, "line_id long, file_name string, received_at timestamp, line_no int, line string")
    found = classify_lines(landing).first()["reason"]
    assert (found is None) if reason is None else (found is not None and reason.split("_")[-1] in found)


def test_refresh_mark_keeps_the_repeated_hour(spark, tmp_path):
    """Loads at 05:30 and 06:30 UTC on the day that New York sets its clocks back both count."""
    rows = lambda *loads: spark.createDataFrame([(i, 1, 1, dt.date(2024, 11, 2), a, m) for i, (a, m) in enumerate(loads)],
                                                "txn_id long, employee_id long, benefit_id long, txn_date date, amount int, t string"
                                                ).selectExpr("* except (amount, t)", "CAST(amount AS DECIMAL(18,2)) AS amount",
                                                             "CAST(t AS TIMESTAMP) AS loaded_at")
    employees = spark.createDataFrame([(1, "A", 1)], "employee_id long, full_name string, department_id long")
    departments = spark.createDataFrame([(1, "D")], "department_id long, department_name string")
    first, second = (10, "2024-11-03 05:30:00Z"), (5, "2024-11-03 06:30:00Z")
    refresh.refresh_monthly(spark, rows(first), employees, departments, str(tmp_path))
    assert refresh.read_high_water(spark, str(tmp_path)) == 1730611800000000
    stored = refresh.refresh_monthly(spark, rows(first, second), employees, departments, str(tmp_path))
    assert [r.total_spend for r in stored.collect()] == [15.0]
