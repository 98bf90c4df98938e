"""From stored spend to the department KPI: what the joins drop, what they multiply, what is outdated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import month_start
from spendlens.functions.money import to_double
from spendlens.operators.versions import current_versions


def spend_reconciliation(txns: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """How each month's stored spend becomes the department KPI's total.

    Every row carries the number of employee rows that lead it to a department (k) instead of
    being multiplied by the joins.  stored_spend - no_employee - no_department + multiplied =
    kpi_spend, the month's total in the KPI; without ``outdated`` it is that over current versions.
    Columns: month, stored_spend, no_employee, no_department, multiplied, kpi_spend, outdated.
    """
    by = ["employee_id", month_start("txn_date").alias("month")]
    amount = F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))
    stored = txns.groupBy(*by).agg(F.sum(amount).alias("spend"))
    current = current_versions(txns.select("txn_id", "loaded_at", "employee_id", "txn_date", "amount"))
    current = current.groupBy(*by).agg(F.sum(amount).alias("current"))
    zero = F.lit(0).cast("decimal(28,2)")
    sums = stored.select("*", zero.alias("current")).unionByName(current.select("*", zero.alias("spend"))).groupBy(
        "employee_id", "month").agg(F.sum("spend").alias("spend"), F.sum("current").alias("current"))

    known = departments.select("department_id", F.lit(1).alias("_known"))
    matches = employees.where(F.col("employee_id").isNotNull()).join(known, "department_id", "left").groupBy(
        "employee_id").agg(F.count("_known").alias("k"))
    k = F.col("k").cast("decimal(10,0)")
    terms = {"stored_spend": F.col("spend"),
             "no_employee": F.when(F.col("k").isNull(), F.col("spend")),
             "no_department": F.when(F.col("k") == 0, F.col("spend")),
             "multiplied": F.when(F.col("k") > 1, F.col("spend") * (k - 1)),
             "kpi_spend": F.col("spend") * k,
             "outdated": (F.col("spend") - F.col("current")) * k}
    return sums.join(matches, "employee_id", "left").groupBy("month").agg(
        *(to_double(F.coalesce(F.sum(term), zero)).alias(name) for name, term in terms.items()))


SPEND_RECONCILIATION_SQL = """
WITH k AS (SELECT e.employee_id, count(d.department_id) AS k FROM employees e
           LEFT JOIN departments d ON e.department_id = d.department_id GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, coalesce(amount, 0) AS amount, k,
             row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) > 1 AS old
      FROM benefit_txns b LEFT JOIN k ON b.employee_id = k.employee_id)
SELECT month, CAST(sum(amount) AS DOUBLE) AS stored_spend,
       CAST(coalesce(sum(amount) FILTER (WHERE k IS NULL), 0) AS DOUBLE) AS no_employee,
       CAST(coalesce(sum(amount) FILTER (WHERE k = 0), 0) AS DOUBLE) AS no_department,
       CAST(coalesce(sum((k - 1) * amount) FILTER (WHERE k > 1), 0) AS DOUBLE) AS multiplied,
       CAST(coalesce(sum(k * amount), 0) AS DOUBLE) AS kpi_spend,
       CAST(coalesce(sum(k * amount) FILTER (WHERE old), 0) AS DOUBLE) AS outdated
FROM t GROUP BY month
"""
