"""Exploration tables over the monthly panel and the leaderboard.

These are the tables behind the exploration charts: one department's series,
the latest month, all-time totals, the month-by-department matrix, the top
department's trend and a per-benefit leaderboard preview.  All of them start
from the file-job panel (or the warehouse KPIs), which is already reduced to
one row per department and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import to_double
from spendlens.operators.windows import head_per_group, moving_average
from spendlens.plans import kpis
from spendlens.plans import panel as P

DEFAULT_DEPARTMENT = "Engineering West"


def department_monthly_slice(panel: DataFrame, department_name: str = DEFAULT_DEPARTMENT) -> DataFrame:
    """Monthly series of one department name, compared exactly.  Columns: month, total_spend."""
    return panel.where(F.col("department_name") == F.lit(department_name)).select(
        "month", to_double("total").alias("total_spend"))


def latest_rows(panel: DataFrame) -> DataFrame:
    """The panel's rows at its greatest month, found in one pass: a month holds a row per department."""
    months = panel.groupBy("month").agg(F.collect_list(F.struct(*panel.columns)).alias("rows"))
    return months.orderBy(F.desc("month")).limit(1).select(F.inline("rows"))


def latest_month_spend(panel: DataFrame) -> DataFrame:
    """Rows at the greatest month of the whole panel (not per department).

    Columns: month, department_name, total_spend.
    """
    return latest_rows(panel).select("month", "department_name", to_double("total").alias("total_spend"))


def department_totals(panel: DataFrame) -> DataFrame:
    """All-time spend per department name.  Columns: department_name, total_spend."""
    return (panel.groupBy("department_name").agg(F.sum("total").alias("total"))
            .select("department_name", to_double("total").alias("total_spend")))


def monthly_spend_pivot(panel: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Month-by-department matrix: one column per department name, empty cells NULL.

    ``names`` are the pivot columns; by default the distinct department
    names of the panel.  Passing them (for example from the dimensions, a
    dimension-sized list) saves a pass over the data.  Names compare exactly;
    of names that differ only in case, the later ones in sort order get a
    number, as in ``sales (2)``, because column names ignore case.
    """
    if names is None:
        names = [r[0] for r in panel.select("department_name").distinct().collect()]
    names = sorted(n for n in set(names) if n is not None)
    labels, taken = [], {"month"}
    for name in names:
        label, n = name, 1
        while label.lower() in taken:
            n += 1
            label = f"{name} ({n})"
        taken.add(label.lower())
        labels.append(label)
    sums = [F.sum(F.when(F.col("department_name") == name, F.col("total"))).alias(f"total_{i}")
            for i, name in enumerate(names)]
    if not sums:
        return panel.select("month").distinct()
    wide = panel.groupBy("month").agg(*sums)
    return wide.select("month", *[to_double(f"total_{i}") for i in range(len(names))]).toDF("month", *labels)


def panel_extent(panel: DataFrame) -> DataFrame:
    """First and last month, distinct months, distinct departments and rows of the panel."""
    return panel.agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.countDistinct("month").cast("long").alias("months"),
        F.countDistinct("department_name").cast("long").alias("departments"),
        F.count(F.lit(1)).cast("long").alias("rows"))


def monthly_spend_head(monthly: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows of the warehouse monthly KPI in report order, numbered in ``row_no``.

    Order: month (NULL first), total_spend descending (NULL last), department name (NULL first).
    """
    order = [F.col("month").asc_nulls_first(), F.col("total_spend").desc_nulls_last(),
             F.col("department_name").asc_nulls_first()]
    top = monthly.orderBy(*order).limit(n)
    numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("row_no", "month", "department_name", "total_spend", "share_pct")


def top_department(panel: DataFrame) -> DataFrame:
    """The department name with the largest all-time spend; ties go to the smaller name."""
    totals = panel.groupBy("department_name").agg(F.sum("total").alias("total"))
    best = totals.orderBy(F.col("total").desc(), F.col("department_name").asc()).limit(1)
    return best.select("department_name", to_double("total").alias("total_spend"))


def first_five_per_benefit(leaderboard: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` leaderboard rows per benefit by (pos, employee_id, full_name), cutting ties."""
    order = [F.col("pos").asc(), F.col("employee_id").asc(), F.col("full_name").asc()]
    return head_per_group(leaderboard, ["benefit_name"], order, n)


def top_department_trend(panel: DataFrame) -> DataFrame:
    """Monthly spend and unrounded 3-row moving average of the top department.

    Columns: month, total_spend, moving_avg_3m.
    """
    best = top_department(panel).select("department_name")
    series = panel.join(F.broadcast(best), "department_name", "left_semi")
    avg = moving_average(series, ["department_name"], "month", "total", "moving_avg_3m")
    return avg.select("month", to_double("total").alias("total_spend"), "moving_avg_3m")


def department_monthly_spend_filled(panel: DataFrame) -> DataFrame:
    """Every calendar month between each department's first and last panel month, with 0
    spend for months without a row (``observed`` false).  Columns: month,
    department_name, total_spend, observed.

    Each row is followed by the months up to the department's next row, so the panel is read once.
    """
    following = F.lead("month").over(Window.partitionBy("department_name").orderBy("month"))
    last = F.coalesce(F.add_months(following, -1), F.col("month"))
    rows = panel.withColumn("_months", F.sequence("month", last, F.expr("INTERVAL 1 MONTH"))).select(
        "department_name", F.posexplode("_months").alias("_gap", "month"), "total")
    observed = F.col("_gap") == 0
    return rows.select("month", "department_name",
                       F.when(observed, to_double("total")).otherwise(0.0).alias("total_spend"), observed.alias("observed"))


def department_names(tables) -> list[str]:
    """Distinct names of departments that have employees (dimension data only)."""
    ed = P.employee_departments(tables.employees, tables.departments)
    return [r[0] for r in ed.select("department_name").distinct().collect()]


def local_panel(tables) -> DataFrame:
    """The file-job panel of a table set (month, department_name, exact decimal total)."""
    return P.local_panel(tables.txns, tables.employees, tables.departments)


def warehouse_monthly(tables) -> DataFrame:
    return kpis.monthly_department_spend(tables.txns, tables.employees, tables.departments)


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------

_LOCAL_PANEL = """
  SELECT CAST(date_trunc('month', t.txn_date) AS DATE) AS month, d.department_name,
         coalesce(sum(t.amount), 0) AS total
  FROM benefit_txns t
  JOIN employees e ON t.employee_id = e.employee_id
  JOIN departments d ON e.department_id = d.department_id
  WHERE t.txn_date IS NOT NULL AND d.department_name IS NOT NULL
  GROUP BY 1, 2
"""

DEPARTMENT_MONTHLY_SLICE_SQL = f"""
WITH p AS ({_LOCAL_PANEL})
SELECT month, CAST(total AS DOUBLE) AS total_spend FROM p WHERE department_name = 'Engineering West'
"""

LATEST_MONTH_SPEND_SQL = f"""
WITH p AS ({_LOCAL_PANEL})
SELECT month, department_name, CAST(total AS DOUBLE) AS total_spend
FROM p WHERE month = (SELECT max(month) FROM p)
"""

DEPARTMENT_TOTALS_SQL = f"""
WITH p AS ({_LOCAL_PANEL})
SELECT department_name, CAST(sum(total) AS DOUBLE) AS total_spend FROM p GROUP BY 1
"""

PANEL_EXTENT_SQL = f"""
WITH p AS ({_LOCAL_PANEL})
SELECT min(month) AS first_month, max(month) AS last_month,
       CAST(count(DISTINCT month) AS BIGINT) AS months,
       CAST(count(DISTINCT department_name) AS BIGINT) AS departments,
       CAST(count(*) AS BIGINT) AS rows
FROM p
"""

MONTHLY_SPEND_HEAD_SQL = f"""
WITH m AS ({kpis.MONTHLY_DEPARTMENT_SPEND_SQL})
SELECT CAST(row_number() OVER (ORDER BY month ASC NULLS FIRST, total_spend DESC NULLS LAST,
                               department_name ASC NULLS FIRST) AS INTEGER) AS row_no,
       month, department_name, total_spend, share_pct
FROM m
ORDER BY row_no
LIMIT 5
"""

TOP_DEPARTMENT_SQL = f"""
WITH p AS ({_LOCAL_PANEL})
SELECT department_name, CAST(sum(total) AS DOUBLE) AS total_spend
FROM p GROUP BY 1 ORDER BY sum(total) DESC, department_name ASC LIMIT 1
"""

FIRST_FIVE_PER_BENEFIT_SQL = f"""
WITH r AS ({kpis.TOP_SPENDERS_BY_BENEFIT_SQL})
SELECT benefit_name, employee_id, full_name, total_spend, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY benefit_name ORDER BY pos, employee_id, full_name) AS n FROM r
) WHERE n <= 5
"""

DEPARTMENT_MONTHLY_SPEND_FILLED_SQL = f"""
WITH p AS ({_LOCAL_PANEL}),
r AS (SELECT department_name, min(month) AS lo, max(month) AS hi FROM p GROUP BY 1),
g AS (SELECT department_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM r)
SELECT g.month, g.department_name, coalesce(CAST(p.total AS DOUBLE), 0.0) AS total_spend,
       p.total IS NOT NULL AS observed
FROM g LEFT JOIN p ON g.department_name = p.department_name AND g.month = p.month
"""

TOP_DEPARTMENT_TREND_SQL = f"""
WITH p AS ({_LOCAL_PANEL}),
best AS (SELECT department_name FROM p GROUP BY 1 ORDER BY sum(total) DESC, department_name ASC LIMIT 1)
SELECT month, CAST(total AS DOUBLE) AS total_spend,
       CAST(sum(total) OVER win AS DOUBLE) / count(*) OVER win AS moving_avg_3m
FROM p WHERE department_name = (SELECT department_name FROM best)
WINDOW win AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
