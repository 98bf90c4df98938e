"""Planning: next year's budget, and what monthly spending limits would cut."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import month_start
from spendlens.functions.money import to_double
from spendlens.operators.quantiles import values_at_percent
from spendlens.operators.versions import current_versions
from spendlens.plans import kpis
from spendlens.plans import panel as P
from spendlens.plans.features import DEFAULT_BEFORE

DEFAULT_LEVELS = (75, 90, 95, 99)


def annual_budget_plan(txns: DataFrame, employees: DataFrame, departments: DataFrame,
                       before: str = DEFAULT_BEFORE) -> DataFrame:
    """Each department's planned spend for the twelve months from ``before`` on, the first day of a month.

    A month's plan is the spend of the same month a year earlier times the department's growth: its spend in
    the last twelve months over that in the twelve before, or 1 where either is missing, zero or negative.
    Departments without a row in the last twelve months have no plan; months without a row count as 0.
    Columns: department_name, month, base_spend, growth, planned_spend.
    """
    start = F.lit(before).cast("date")
    year_ago = F.add_months(start, -12)
    recent = txns.where((F.col("txn_date") >= F.add_months(start, -24)) & (F.col("txn_date") < start))
    is_last = F.col("month") >= year_ago
    # At most twelve entries for each department.
    course = F.map_from_entries(F.collect_list(F.when(is_last, F.struct("month", "total"))))
    years = P.local_panel(recent, employees, departments).groupBy("department_name").agg(
        course.alias("course"), F.sum(F.when(is_last, F.col("total"))).alias("last"),
        F.sum(F.when(~is_last, F.col("total"))).alias("earlier")).where(F.size("course") > 0)
    growth = F.when((F.col("last") > 0) & (F.col("earlier") > 0), to_double("last") / to_double("earlier")).otherwise(1.0)
    months = F.explode(F.sequence(start, F.add_months(start, 11), F.expr("INTERVAL 1 MONTH"))).alias("month")
    plan = years.select("department_name", "course", growth.alias("growth"), months)
    base = F.coalesce(to_double(F.try_element_at("course", F.add_months("month", -12))), F.lit(0.0))
    return plan.select("department_name", "month", base.alias("base_spend"), "growth",
                       (base * F.col("growth")).alias("planned_spend"))


def benefit_limit_simulation(txns: DataFrame, benefits: DataFrame, levels: Sequence[int] = DEFAULT_LEVELS) -> DataFrame:
    """Whom a monthly limit per employee would affect on each benefit, and the spend it would cut.

    A usage is an employee's spend on a benefit in a month, over current versions.  The limit of a level is the
    usage at that percentage of the benefit's usages in ascending order; usages above it are cut to it.
    Columns: benefit_name, level, monthly_limit, users, users_over, cut_spend, cut_pct (of all the benefit's
    spend; NULL unless that is positive).
    """
    levels = list(dict.fromkeys(levels))
    current = current_versions(txns.select("txn_id", "loaded_at", "employee_id", "benefit_id", "txn_date", "amount"))
    spent = current.where("employee_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL").groupBy(
        "benefit_id", "employee_id", month_start("txn_date").alias("month")).agg(F.sum("amount").alias("spend"))
    usages = spent.join(benefits.select("benefit_id", "benefit_name"), "benefit_id").groupBy(
        "benefit_name", "employee_id", "month").agg(F.sum("spend").alias("usage"))
    usages, found = values_at_percent(usages, "benefit_name", "usage", ["employee_id", "month"], levels)
    limits = found.groupBy(F.col("benefit_name").alias("_name")).agg(
        *(F.max(F.when(F.col("level") == n, F.col("usage"))).alias(f"limit_{n}") for n in levels))
    above = usages.join(limits, F.col("benefit_name").eqNullSafe(F.col("_name")))
    # One row for each user first, so that distinct users are plain counts.
    cut = {n: F.greatest(F.col("usage") - F.col(f"limit_{n}"), F.lit(0)) for n in levels}
    users = above.groupBy("benefit_name", "employee_id").agg(
        F.sum("usage").alias("total"), *(F.max(f"limit_{n}").alias(f"limit_{n}") for n in levels),
        *(F.sum(cut[n]).alias(f"cut_{n}") for n in levels))
    sums = users.groupBy("benefit_name").agg(
        F.count("*").alias("users"), F.sum("total").alias("total"),
        F.array(*(F.struct(F.lit(n).alias("level"), to_double(F.max(f"limit_{n}")).alias("monthly_limit"),
                           F.count_if(F.col(f"cut_{n}") > 0).alias("users_over"),
                           to_double(F.sum(f"cut_{n}")).alias("cut_spend")) for n in levels)).alias("levels"))
    percent = F.when(F.col("total") > 0, 100 * F.col("cut_spend") / to_double("total"))
    return sums.select("benefit_name", "users", "total", F.inline("levels")).select(
        "benefit_name", "level", "monthly_limit", "users", "users_over", "cut_spend", percent.alias("cut_pct"))


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------

ANNUAL_BUDGET_PLAN_SQL = f"""
WITH p AS (SELECT *, month >= DATE '2024-09-01' AS is_last FROM ({kpis.MONTHLY_DEPARTMENT_SPEND_LOCAL_SQL})
           WHERE month >= DATE '2023-09-01' AND month < DATE '2025-09-01'),
g AS (SELECT department_name, sum(total_spend) FILTER (WHERE is_last) AS l, sum(total_spend) FILTER (WHERE NOT is_last) AS e
      FROM p GROUP BY 1 HAVING bool_or(is_last)),
m AS (SELECT CAST(unnest(generate_series(DATE '2025-09-01', DATE '2026-08-01', INTERVAL 1 MONTH)) AS DATE) AS month),
r AS (SELECT g.department_name, m.month, coalesce(p.total_spend, 0) AS base_spend,
             CASE WHEN l > 0 AND e > 0 THEN l / e ELSE 1 END AS growth
      FROM g CROSS JOIN m LEFT JOIN p ON p.department_name = g.department_name AND p.month = m.month - INTERVAL 1 YEAR)
SELECT *, base_spend * growth AS planned_spend FROM r
"""

BENEFIT_LIMIT_SIMULATION_SQL = """
WITH c AS (SELECT * FROM benefit_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1),
u AS (SELECT benefit_name, employee_id, date_trunc('month', txn_date) AS month, sum(amount) AS usage
      FROM c JOIN benefits USING (benefit_id)
      WHERE employee_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY benefit_name ORDER BY usage) AS p, count(*) OVER (PARTITION BY benefit_name) AS n
      FROM u),
v AS (SELECT CAST(unnest([75, 90, 95, 99]) AS INTEGER) AS level),
l AS (SELECT benefit_name, level, usage AS monthly_limit FROM r JOIN v ON p = (level * n + 99) // 100)
SELECT benefit_name, level, CAST(monthly_limit AS DOUBLE) AS monthly_limit, count(DISTINCT employee_id) AS users,
       count(DISTINCT employee_id) FILTER (WHERE usage > monthly_limit) AS users_over,
       CAST(sum(greatest(usage - monthly_limit, 0)) AS DOUBLE) AS cut_spend,
       CASE WHEN sum(usage) > 0 THEN 100 * CAST(sum(greatest(usage - monthly_limit, 0)) AS DOUBLE) / CAST(sum(usage) AS DOUBLE) END
         AS cut_pct
FROM u JOIN l USING (benefit_name) GROUP BY benefit_name, level, l.monthly_limit
"""
