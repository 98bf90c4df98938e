"""Transactions joined to their employee, department and benefit names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import month_start
from spendlens.operators.joins import join_dimension, join_rows

ENRICHED_COLUMNS = ["txn_id", "loaded_at", "employee_id", "full_name", "department_id", "department_name",
                    "benefit_id", "benefit_name", "txn_date", "month", "amount"]


def enriched_txns(txns: DataFrame, employees: DataFrame, departments: DataFrame, benefits: DataFrame,
                  how: str = "inner") -> DataFrame:
    """One row per transaction row and matching dimension rows.

    ``how="inner"`` keeps fully matched rows only; ``how="left"`` keeps every
    transaction row, with NULL names where a key is missing (the employee's
    department_id is kept when only the department is missing).  The
    employee and department dimensions are joined to each other first, so the
    transaction rows go through one employee join and one benefit join.
    """
    emp = employees.select("employee_id", "full_name", "department_id")
    dept = departments.select("department_id", "department_name")
    if how == "inner":
        emp = emp.where(F.col("department_id").isNotNull())
    emp_dept = join_dimension(emp, dept, "department_id", how)
    rows = txns.select("txn_id", "loaded_at", "employee_id", "benefit_id", "txn_date", "amount")
    with_emp = join_rows(rows, emp_dept, "employee_id", how)
    with_ben = join_dimension(with_emp, benefits.select("benefit_id", "benefit_name"), "benefit_id", how)
    return with_ben.withColumn("month", month_start("txn_date")).select(*ENRICHED_COLUMNS)


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------

_ENRICHED_SELECT = """
SELECT t.txn_id, t.loaded_at AT TIME ZONE 'UTC' AS loaded_at, t.employee_id, e.full_name, e.department_id, d.department_name,
       t.benefit_id, b.benefit_name, t.txn_date, CAST(date_trunc('month', t.txn_date) AS DATE) AS month, t.amount
"""

ENRICHED_TXNS_SQL = _ENRICHED_SELECT + """
FROM benefit_txns t
JOIN employees e ON t.employee_id = e.employee_id
JOIN departments d ON e.department_id = d.department_id
JOIN benefits b ON t.benefit_id = b.benefit_id
"""

ENRICHED_TXNS_LEFT_SQL = _ENRICHED_SELECT + """
FROM benefit_txns t
LEFT JOIN employees e ON t.employee_id = e.employee_id
LEFT JOIN departments d ON e.department_id = d.department_id
LEFT JOIN benefits b ON t.benefit_id = b.benefit_id
"""
