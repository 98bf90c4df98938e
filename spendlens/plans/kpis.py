"""The spend KPIs.

Two semantic profiles exist.  The *warehouse* profile (the default) joins
inner, keeps NULL months and names as groups, rounds totals half up to two
places and ranks with shared positions.  The *file-job* profile (``_local``
suffix) drops rows with missing keys, keeps unrounded sums (0 for all-NULL
groups) and numbers ranks uniquely.

Each function returns a lazy DataFrame.  The ``*_SQL`` constants state the
same results as plain SQL over tables registered under their own names; the
test suite runs them on DuckDB to cross-check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import month_start
from spendlens.functions.money import round_money, to_double
from spendlens.operators.joins import join_dimension
from spendlens.operators.versions import as_of, current_versions
from spendlens.operators.windows import (
    calendar_moving_average,
    keep_top,
    moving_average,
    moving_average_rounded,
    number_within,
    rank_within,
    share_within,
)
from spendlens.plans import panel as P

TOP_N = 10


def monthly_from_totals(totals: DataFrame) -> DataFrame:
    """The warehouse monthly KPI from exact (month, department_name, total) rows:
    totals rounded half up and each row's share of its month added."""
    rounded = totals.withColumn("total_spend", round_money("total"))
    shared = share_within(rounded, ["month"], "total_spend", "share_pct")
    return shared.select("month", "department_name", to_double("total_spend").alias("total_spend"),
                         "share_pct")


def monthly_department_spend(txns: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Monthly spend per department name with its share of the month (warehouse profile).

    Columns: month, department_name, total_spend, share_pct.
    """
    return monthly_from_totals(P.department_month_totals(txns, employees, departments))


def monthly_department_spend_local(txns: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Monthly spend per department name, file-job profile (no share, unrounded).

    Columns: month, department_name, total_spend.
    """
    return P.local_panel(txns, employees, departments).select(
        "month", "department_name", to_double("total").alias("total_spend"))


def department_moving_average(txns: DataFrame, employees: DataFrame, departments: DataFrame,
                              size: int = 3) -> DataFrame:
    """Warehouse monthly totals with a rounded moving average over the last ``size`` rows.

    Columns: department_name, month, total_spend, moving_avg_3m.
    """
    totals = P.department_month_totals(txns, employees, departments)
    rounded = totals.withColumn("total_spend", round_money("total"))
    avg = moving_average_rounded(rounded, ["department_name"], "month", "total_spend", "moving_avg_3m", size)
    return avg.select("department_name", "month", to_double("total_spend").alias("total_spend"),
                      to_double("moving_avg_3m").alias("moving_avg_3m"))


def department_growth_streaks(txns: DataFrame, employees: DataFrame, departments: DataFrame,
                              min_rises: int = 3) -> DataFrame:
    """Runs of at least ``min_rises`` successive rows in which a department's moving average rose.

    Rows follow each other by month whatever the gap; a missing average never rises.
    Columns: department_name, start_month, end_month, rises, avg_before, avg_end.
    """
    in_order = Window.partitionBy("department_name").orderBy("month")
    rows = department_moving_average(txns, employees, departments).withColumn(
        "before", F.lag("moving_avg_3m").over(in_order))
    rows = rows.withColumn("rose", F.coalesce(F.col("moving_avg_3m") > F.col("before"), F.lit(False)))
    # Rows that rose in succession have the same number of other rows before them.
    rows = rows.withColumn("streak", F.count_if(~F.col("rose")).over(in_order))
    streaks = rows.where("rose").groupBy("department_name", "streak").agg(
        F.min("month").alias("start_month"), F.max("month").alias("end_month"), F.count("*").alias("rises"),
        F.min_by("before", "month").alias("avg_before"), F.max_by("moving_avg_3m", "month").alias("avg_end"))
    return streaks.where(F.col("rises") >= min_rises).drop("streak")


def monthly_department_spend_current(txns: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """The warehouse monthly KPI over the current version of each transaction only."""
    needed = txns.select("txn_id", "loaded_at", "employee_id", "txn_date", "amount")
    return monthly_department_spend(current_versions(needed), employees, departments)


DEFAULT_AS_OF = "2025-01-01 00:00:00"


def monthly_spend_as_of(txns: DataFrame, employees: DataFrame, departments: DataFrame,
                        as_of_time: str = DEFAULT_AS_OF) -> DataFrame:
    """The warehouse monthly KPI as it stood at ``as_of_time`` (UTC): rows loaded by then,
    each transaction at its version current then."""
    needed = txns.select("txn_id", "loaded_at", "employee_id", "txn_date", "amount")
    return monthly_department_spend(as_of(needed, as_of_time), employees, departments)


def monthly_moving_average_local(monthly_local: DataFrame, size: int = 3) -> DataFrame:
    """Add the unrounded ``size``-row moving average to a file-job monthly table.

    Takes the table produced by :func:`monthly_department_spend_local` (or its
    exported copy) with columns month, department_name, total_spend.
    """
    exact = monthly_local.withColumn("_v", F.col("total_spend").cast("decimal(38,2)"))
    avg = moving_average(exact, ["department_name"], "month", "_v", "moving_avg_3m", size)
    return avg.select("month", "department_name", "total_spend", "moving_avg_3m")


def local_moving_average(txns: DataFrame, employees: DataFrame, departments: DataFrame,
                         size: int = 3) -> DataFrame:
    """File-job monthly panel with the unrounded row-based moving average.

    Columns: month, department_name, total_spend, moving_avg_3m.
    """
    panel = P.local_panel(txns, employees, departments)
    avg = moving_average(panel, ["department_name"], "month", "total", "moving_avg_3m", size)
    return avg.select("month", "department_name", to_double("total").alias("total_spend"), "moving_avg_3m")


def department_moving_average_calendar(txns: DataFrame, employees: DataFrame, departments: DataFrame,
                                       months: int = 3) -> DataFrame:
    """File-job panel with a calendar-month moving average (gaps count as zero, always / months).

    Columns: month, department_name, total_spend, moving_avg_3m.
    """
    panel = P.local_panel(txns, employees, departments)
    avg = calendar_moving_average(panel, ["department_name"], "month", "total", "moving_avg_3m", months)
    return avg.select("month", "department_name", to_double("total").alias("total_spend"), "moving_avg_3m")


def top_spenders_by_benefit(txns: DataFrame, employees: DataFrame, benefits: DataFrame,
                            n: int = TOP_N) -> DataFrame:
    """Top ``n`` employees per benefit name by rounded all-time spend, ``rank()`` positions.

    Ties share a position, so a benefit may return more than ``n`` rows.
    Columns: benefit_name, employee_id, full_name, total_spend, pos.
    """
    totals = P.benefit_employee_totals(txns, employees, benefits).withColumn("total_spend", round_money("total"))
    ranked = keep_top(rank_within(totals, ["benefit_name"], "total_spend"), "pos", n)
    return ranked.select("benefit_name", "employee_id", "full_name",
                         to_double("total_spend").alias("total_spend"), "pos")


def top_spenders_by_benefit_local(txns: DataFrame, employees: DataFrame, benefits: DataFrame,
                                  n: int = TOP_N) -> DataFrame:
    """Top ``n`` employees per benefit name, unique positions (file-job profile).

    Ties go to the smaller employee id, then the smaller name.
    Columns: benefit_name, employee_id, full_name, total_spend, pos.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    totals = (P.benefit_employee_totals(txns, employees, benefits)
              .where(F.col("full_name").isNotNull() & F.col("benefit_name").isNotNull())
              .withColumn("total", F.coalesce("total", zero)))
    order = [F.col("total").desc(), F.col("employee_id").asc(), F.col("full_name").asc()]
    ranked = keep_top(number_within(totals, ["benefit_name"], order), "pos", n)
    return ranked.select("benefit_name", "employee_id", "full_name", to_double("total").alias("total_spend"), "pos")


def employee_benefit_totals(txns: DataFrame, employees: DataFrame, benefits: DataFrame) -> DataFrame:
    """All-time spend and row count per (benefit_name, employee_id, full_name), before ranking.

    Columns: benefit_name, employee_id, full_name, total_spend, txns.
    """
    totals = P.benefit_employee_totals(txns, employees, benefits)
    return totals.select("benefit_name", "employee_id", "full_name",
                         to_double(round_money("total")).alias("total_spend"), F.col("txns").cast("long"))


def employee_monthly_spend(txns: DataFrame) -> DataFrame:
    """Spend and row count per (employee_id, month); no dimension needed.

    Columns: employee_id, month, total_spend, txns.
    """
    pre = P.spend_by_employee_month(txns.where(F.col("txn_date").isNotNull()))
    return pre.select("employee_id", "month", to_double(round_money("spend")).alias("total_spend"),
                      F.col("txns").cast("long"))


def benefit_monthly_spend(txns: DataFrame, benefits: DataFrame) -> DataFrame:
    """Monthly spend per benefit name with its share of the month (warehouse profile).

    Columns: month, benefit_name, total_spend, share_pct.
    """
    pre = (txns.where(F.col("benefit_id").isNotNull())
           .groupBy("benefit_id", month_start("txn_date").alias("month"))
           .agg(F.sum("amount").alias("spend")))
    joined = join_dimension(pre, benefits.select("benefit_id", "benefit_name"), "benefit_id")
    totals = (joined.groupBy("month", "benefit_name").agg(F.sum("spend").alias("total"))
              .withColumn("total_spend", round_money("total")))
    shared = share_within(totals, ["month"], "total_spend", "share_pct")
    return shared.select("month", "benefit_name", to_double("total_spend").alias("total_spend"), "share_pct")


def benefit_kind_monthly_spend(txns: DataFrame, benefits: DataFrame) -> DataFrame:
    """Monthly spend per benefit kind (``flexible``, ``fixed``; a NULL kind is its own group)
    with each kind's share of the month, warehouse profile.

    Columns: month, kind, total_spend, share_pct.
    """
    pre = (txns.where(F.col("benefit_id").isNotNull())
           .groupBy("benefit_id", month_start("txn_date").alias("month"))
           .agg(F.sum("amount").alias("spend")))
    joined = join_dimension(pre, benefits.select("benefit_id", "kind"), "benefit_id")
    totals = (joined.groupBy("month", "kind").agg(F.sum("spend").alias("total"))
              .withColumn("total_spend", round_money("total")))
    shared = share_within(totals, ["month"], "total_spend", "share_pct")
    return shared.select("month", "kind", to_double("total_spend").alias("total_spend"), "share_pct")


def department_benefit_mix(txns: DataFrame, employees: DataFrame, departments: DataFrame,
                           benefits: DataFrame) -> DataFrame:
    """All-time spend per (department_name, benefit_name) and each benefit's share of its department.

    Columns: department_name, benefit_name, total_spend, share_pct.
    """
    pre = P.spend_by_employee_benefit(txns)
    ed = P.employee_departments(employees, departments).select("employee_id", "department_name")
    ben = benefits.select("benefit_id", "benefit_name")
    joined = join_dimension(join_dimension(pre, ben, "benefit_id"), ed, "employee_id")
    totals = (joined.groupBy("department_name", "benefit_name").agg(F.sum("spend").alias("total"))
              .withColumn("total_spend", round_money("total")))
    shared = share_within(totals, ["department_name"], "total_spend", "share_pct")
    return shared.select("department_name", "benefit_name", to_double("total_spend").alias("total_spend"),
                         "share_pct")


def approx_monthly_spenders(txns: DataFrame, employees: DataFrame, departments: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """Estimated distinct spending employees per (month, department_name).

    HyperLogLog++ sketches (relative standard deviation ``rsd``) merge
    map-side, so no group is ever materialised.  Columns: month,
    department_name, est_spenders.
    """
    pre = (txns.where(F.col("employee_id").isNotNull())
           .select("employee_id", month_start("txn_date").alias("month")).distinct())
    ed = P.employee_departments(employees, departments).select("employee_id", "department_name")
    joined = join_dimension(pre, ed, "employee_id")
    return (joined.groupBy("month", "department_name")
            .agg(F.approx_count_distinct("employee_id", rsd).cast("double").alias("est_spenders")))


def approx_amount_quantiles_by_benefit(txns: DataFrame, benefits: DataFrame,
                                       accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of amounts per benefit name.

    ``percentile_approx`` keeps mergeable quantile sketches with rank error
    about ``1 / accuracy``.  Columns: benefit_name, amounts, p50, p90.
    """
    rows = txns.where(F.col("amount").isNotNull() & F.col("benefit_id").isNotNull()).select("benefit_id", "amount")
    joined = join_dimension(rows, benefits.select("benefit_id", "benefit_name"), "benefit_id")
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    agg = joined.groupBy("benefit_name").agg(F.count(F.lit(1)).alias("amounts"), q.alias("q"))
    return agg.select("benefit_name", F.col("amounts").cast("long"),
                      F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------

# 100 * a / b rounded half up to 2 places, computed on integer cents.
_PERCENT = ("CASE WHEN {b} IS NULL OR {b} = 0 OR {a} IS NULL THEN NULL ELSE "
            "sign({a}) * sign({b}) * CAST((20000 * abs(CAST({a} * 100 AS HUGEINT)) + abs(CAST({b} * 100 AS HUGEINT))) "
            "// (2 * abs(CAST({b} * 100 AS HUGEINT))) AS DOUBLE) / 100 END")

_DEPT_JOIN = """FROM benefit_txns t
  JOIN employees e ON t.employee_id = e.employee_id
  JOIN departments d ON e.department_id = d.department_id"""

MONTHLY_DEPARTMENT_SPEND_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', t.txn_date) AS DATE) AS month, d.department_name,
         round(sum(t.amount), 2) AS total
  {_DEPT_JOIN}
  GROUP BY 1, 2
), s AS (SELECT *, sum(total) OVER (PARTITION BY month) AS month_total FROM g)
SELECT month, department_name, CAST(total AS DOUBLE) AS total_spend,
       {_PERCENT.format(a="total", b="month_total")} AS share_pct
FROM s
"""

MONTHLY_DEPARTMENT_SPEND_LOCAL_SQL = f"""
SELECT CAST(date_trunc('month', t.txn_date) AS DATE) AS month, d.department_name,
       CAST(coalesce(sum(t.amount), 0) AS DOUBLE) AS total_spend
{_DEPT_JOIN}
WHERE t.txn_date IS NOT NULL AND d.department_name IS NOT NULL
GROUP BY 1, 2
"""

DEPARTMENT_MOVING_AVERAGE_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', t.txn_date) AS DATE) AS month, d.department_name,
         round(sum(t.amount), 2) AS total
  {_DEPT_JOIN}
  GROUP BY 1, 2
), w AS (
  SELECT *, sum(CAST(total * 100 AS HUGEINT)) OVER win AS s, count(total) OVER win AS n
  FROM g
  WINDOW win AS (PARTITION BY department_name ORDER BY month ASC NULLS FIRST
                 ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT department_name, month, CAST(total AS DOUBLE) AS total_spend,
       CASE WHEN n = 0 THEN NULL ELSE
         sign(s) * CAST((2 * abs(s) + n) // (2 * n) AS DOUBLE) / 100 END AS moving_avg_3m
FROM w
"""

MONTHLY_MOVING_AVERAGE_LOCAL_SQL = f"""
WITH g AS ({MONTHLY_DEPARTMENT_SPEND_LOCAL_SQL.replace("CAST(coalesce(sum(t.amount), 0) AS DOUBLE)", "coalesce(sum(t.amount), 0)")})
SELECT month, department_name, CAST(total_spend AS DOUBLE) AS total_spend,
       CAST(sum(total_spend) OVER win AS DOUBLE) / count(*) OVER win AS moving_avg_3m
FROM g
WINDOW win AS (PARTITION BY department_name ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

DEPARTMENT_MOVING_AVERAGE_CALENDAR_SQL = f"""
WITH g AS ({MONTHLY_DEPARTMENT_SPEND_LOCAL_SQL.replace("CAST(coalesce(sum(t.amount), 0) AS DOUBLE)", "coalesce(sum(t.amount), 0)")})
SELECT a.month, a.department_name, CAST(a.total_spend AS DOUBLE) AS total_spend,
       CAST(sum(b.total_spend) AS DOUBLE) / 3 AS moving_avg_3m
FROM g a JOIN g b ON a.department_name = b.department_name
  AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.month, a.department_name, a.total_spend
"""

_BENEFIT_EMPLOYEE = """
  SELECT b.benefit_name, e.employee_id, e.full_name, sum(t.amount) AS total, count(*) AS txns
  FROM benefit_txns t
  JOIN employees e ON t.employee_id = e.employee_id
  JOIN benefits b ON t.benefit_id = b.benefit_id
  GROUP BY 1, 2, 3
"""

TOP_SPENDERS_BY_BENEFIT_SQL = f"""
WITH g AS ({_BENEFIT_EMPLOYEE}), r AS (
  SELECT benefit_name, employee_id, full_name, round(total, 2) AS total_spend,
         rank() OVER (PARTITION BY benefit_name ORDER BY round(total, 2) DESC NULLS LAST) AS pos
  FROM g
)
SELECT benefit_name, employee_id, full_name, CAST(total_spend AS DOUBLE) AS total_spend, CAST(pos AS BIGINT) AS pos
FROM r WHERE pos <= 10
"""

TOP_SPENDERS_BY_BENEFIT_LOCAL_SQL = f"""
WITH g AS ({_BENEFIT_EMPLOYEE}), r AS (
  SELECT benefit_name, employee_id, full_name, coalesce(total, 0) AS total_spend,
         row_number() OVER (PARTITION BY benefit_name
                            ORDER BY coalesce(total, 0) DESC, employee_id, full_name) AS pos
  FROM g
)
SELECT benefit_name, employee_id, full_name, CAST(total_spend AS DOUBLE) AS total_spend, CAST(pos AS BIGINT) AS pos
FROM r WHERE pos <= 10
"""

EMPLOYEE_BENEFIT_TOTALS_SQL = f"""
WITH g AS ({_BENEFIT_EMPLOYEE})
SELECT benefit_name, employee_id, full_name, CAST(round(total, 2) AS DOUBLE) AS total_spend,
       CAST(txns AS BIGINT) AS txns
FROM g
"""

EMPLOYEE_MONTHLY_SPEND_SQL = """
SELECT employee_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
       CAST(round(sum(amount), 2) AS DOUBLE) AS total_spend, CAST(count(*) AS BIGINT) AS txns
FROM benefit_txns
WHERE employee_id IS NOT NULL AND txn_date IS NOT NULL
GROUP BY 1, 2
"""

BENEFIT_MONTHLY_SPEND_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', t.txn_date) AS DATE) AS month, b.benefit_name,
         round(sum(t.amount), 2) AS total
  FROM benefit_txns t JOIN benefits b ON t.benefit_id = b.benefit_id
  GROUP BY 1, 2
), s AS (SELECT *, sum(total) OVER (PARTITION BY month) AS month_total FROM g)
SELECT month, benefit_name, CAST(total AS DOUBLE) AS total_spend,
       {_PERCENT.format(a="total", b="month_total")} AS share_pct
FROM s
"""

BENEFIT_KIND_MONTHLY_SPEND_SQL = BENEFIT_MONTHLY_SPEND_SQL.replace("b.benefit_name", "b.kind").replace(
    "SELECT month, benefit_name,", "SELECT month, kind,")

DEPARTMENT_BENEFIT_MIX_SQL = f"""
WITH g AS (
  SELECT d.department_name, b.benefit_name, round(sum(t.amount), 2) AS total
  FROM benefit_txns t
  JOIN employees e ON t.employee_id = e.employee_id
  JOIN departments d ON e.department_id = d.department_id
  JOIN benefits b ON t.benefit_id = b.benefit_id
  GROUP BY 1, 2
), s AS (SELECT *, sum(total) OVER (PARTITION BY department_name) AS dept_total FROM g)
SELECT department_name, benefit_name, CAST(total AS DOUBLE) AS total_spend,
       {_PERCENT.format(a="total", b="dept_total")} AS share_pct
FROM s
"""

_CURRENT = """(SELECT * FROM benefit_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1)"""

MONTHLY_DEPARTMENT_SPEND_CURRENT_SQL = MONTHLY_DEPARTMENT_SPEND_SQL.replace(
    "FROM benefit_txns t", f"FROM {_CURRENT} t")

MONTHLY_SPEND_AS_OF_SQL = MONTHLY_DEPARTMENT_SPEND_SQL.replace(
    "FROM benefit_txns t", """FROM (SELECT * FROM benefit_txns
  WHERE (loaded_at AT TIME ZONE 'UTC') <= TIMESTAMP '2025-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1) t""")

MONTHLY_DEPARTMENT_SPEND_NO_SHARE_SQL = f"""
SELECT CAST(date_trunc('month', t.txn_date) AS DATE) AS month, d.department_name,
       CAST(round(sum(t.amount), 2) AS DOUBLE) AS total_spend
{_DEPT_JOIN}
GROUP BY 1, 2
"""
