"""Who uses the benefits: outlying spenders, and use by role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import exact_percent, to_double
from spendlens.operators.quantiles import exact_quartiles
from spendlens.plans import kpis
from spendlens.plans import panel as P


def outlier_spenders(txns: DataFrame, employees: DataFrame, benefits: DataFrame) -> DataFrame:
    """Employees whose all-time spend on a benefit exceeds q3 + 1.5 (q3 - q1) of that benefit's spenders.

    Quartiles are exact and interpolated, and the comparison is exact.  All such rows are returned.
    Columns: benefit_name, employee_id, full_name, total_spend, upper_limit.
    """
    totals = P.benefit_employee_totals(txns, employees, benefits).where(F.col("total").isNotNull())
    quartiles = exact_quartiles(totals, "benefit_name", "total", ["employee_id", "full_name"])
    # 8 times the limit: 4 q3 + 6 (q3 - q1) + 4 q3 with q1 and q3 given four times.
    limits = quartiles.select(F.col("benefit_name").alias("_name"), (5 * F.col("q3_x4") - 3 * F.col("q1_x4")).alias("_limit_x8"))
    above = totals.join(limits, totals["benefit_name"].eqNullSafe(limits["_name"])).where(8 * F.col("total") > F.col("_limit_x8"))
    return above.select("benefit_name", "employee_id", "full_name", to_double("total").alias("total_spend"),
                        (to_double("_limit_x8") / 8).alias("upper_limit"))


def benefit_use_by_role(txns: DataFrame, employees: DataFrame, departments: DataFrame, benefits: DataFrame) -> DataFrame:
    """How the job titles of each department use each benefit.

    An employee row repeated k times counts its spend k times, but is one user and one head.
    Both sides are reduced to one row per employee first, so distinct employees are plain counts.
    Columns: department_name, job_title, benefit_name, headcount, users, uptake_pct, total_spend,
    spend_per_user; a NULL department name or job title is a group of its own.
    """
    staff = employees.where(F.col("employee_id").isNotNull()).join(
        departments.select("department_id", "department_name"), "department_id").groupBy(
        "department_name", "job_title", "employee_id").agg(F.count("*").alias("copies"))
    heads = staff.groupBy("department_name", "job_title").agg(F.count("*").alias("headcount"))
    spend = P.spend_by_employee_benefit(txns).join(benefits.select("benefit_id", "benefit_name"), "benefit_id").groupBy(
        "benefit_name", "employee_id").agg(F.sum("spend").alias("spend"))
    used = spend.join(staff, "employee_id").groupBy("department_name", "job_title", "benefit_name").agg(
        F.count("*").alias("users"), F.sum(F.col("spend") * F.col("copies").cast("decimal(10,0)")).alias("total"))
    same = used["department_name"].eqNullSafe(heads["department_name"]) & used["job_title"].eqNullSafe(heads["job_title"])
    both = used.join(heads, same).select(used["*"], "headcount")
    percent = exact_percent(F.col("users").cast("decimal(20,0)"), F.col("headcount").cast("decimal(20,0)"))
    # Spend per user in hundredths is the total as a percentage of users, in whole percent.
    per_user = exact_percent(F.col("total"), F.col("users").cast("decimal(20,0)"), scale=0) / 100
    return both.select("department_name", "job_title", "benefit_name", "headcount", "users", percent.alias("uptake_pct"),
                       to_double("total").alias("total_spend"), per_user.alias("spend_per_user"))


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------

OUTLIER_SPENDERS_SQL = f"""
WITH t AS (SELECT benefit_name, employee_id, full_name, total_spend, CAST(total_spend AS DECIMAL(28,2)) AS total
           FROM ({kpis.EMPLOYEE_BENEFIT_TOTALS_SQL}) WHERE total_spend IS NOT NULL),
r AS (SELECT benefit_name, total, row_number() OVER (PARTITION BY benefit_name ORDER BY total) - 1 AS p,
             count(*) OVER (PARTITION BY benefit_name) - 1 AS last FROM t),
q AS (SELECT benefit_name,
             sum(total * CASE WHEN p = last // 4 THEN 4 - last % 4 WHEN p = last // 4 + 1 THEN last % 4 ELSE 0 END) AS q1,
             sum(total * CASE WHEN p = 3 * last // 4 THEN 4 - 3 * last % 4
                              WHEN p = 3 * last // 4 + 1 THEN 3 * last % 4 ELSE 0 END) AS q3
      FROM r GROUP BY benefit_name)
SELECT t.benefit_name, employee_id, full_name, total_spend, CAST(5 * q3 - 3 * q1 AS DOUBLE) / 8 AS upper_limit
FROM t JOIN q ON t.benefit_name IS NOT DISTINCT FROM q.benefit_name WHERE 8 * total > 5 * q3 - 3 * q1
"""

BENEFIT_USE_BY_ROLE_SQL = """
WITH staff AS (SELECT e.employee_id, e.job_title, d.department_name
               FROM employees e JOIN departments d ON e.department_id = d.department_id),
heads AS (SELECT department_name, job_title, count(DISTINCT employee_id) AS headcount FROM staff GROUP BY ALL),
used AS (SELECT s.department_name, s.job_title, b.benefit_name, count(DISTINCT s.employee_id) AS users, sum(t.amount) AS total
         FROM benefit_txns t JOIN staff s ON t.employee_id = s.employee_id JOIN benefits b ON t.benefit_id = b.benefit_id
         GROUP BY ALL)
SELECT u.department_name, u.job_title, benefit_name, headcount, users,
       (20000 * users + headcount) // (2 * headcount) / 100 AS uptake_pct, CAST(total AS DOUBLE) AS total_spend,
       sign(total) * ((2 * CAST(abs(total) * 100 AS HUGEINT) + users) // (2 * users)) / 100 AS spend_per_user
FROM used u JOIN heads h ON u.department_name IS NOT DISTINCT FROM h.department_name
  AND u.job_title IS NOT DISTINCT FROM h.job_title
"""
