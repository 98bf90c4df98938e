"""Why department spend changed: yearly drivers, changes of published figures, and lasting shifts."""

from __future__ import annotations

from fractions import Fraction
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import month_start, utc_instant
from spendlens.functions.money import to_double
from spendlens.operators.versions import current_versions
from spendlens.plans import panel as P
from spendlens.plans.features import DEFAULT_BEFORE, DEFAULT_FIRST_MONTH

# A period between two shifts has at least this many rows.
LEAST_PERIOD = 3


def spend_growth_drivers(txns: DataFrame, employees: DataFrame, departments: DataFrame,
                         before: str = DEFAULT_BEFORE) -> DataFrame:
    """Each department's change of spend between the last two years before a date, split into its causes.

    The effects of more users, of more purchases per user and of dearer purchases add up to the change.  A year
    without rows leaves the whole change to the users.  Current versions with an amount count, once for each
    employee row that leads to the department; a NULL name is a group of its own.
    Columns: department_name, spend_before, spend_after, users_before, users_after, users_effect,
    frequency_effect, amount_effect.
    """
    start = F.lit(before).cast("date")
    current = current_versions(txns.select("txn_id", "loaded_at", "employee_id", "txn_date", "amount"))
    spent = current.where(F.col("employee_id").isNotNull() & F.col("amount").isNotNull()
                          & (F.col("txn_date") >= F.add_months(start, -24)) & (F.col("txn_date") < start))
    is_after = F.col("txn_date") >= F.add_months(start, -12)
    zero = F.lit(0).cast("decimal(18,2)")
    each = spent.groupBy("employee_id").agg(
        *(F.sum(F.when(year, F.col("amount")).otherwise(zero)).alias(f"spend_{name}")
          for name, year in (("before", ~is_after), ("after", is_after))),
        F.count_if(~is_after).alias("rows_before"), F.count_if(is_after).alias("rows_after"))
    # One row for each employee and department name, so that distinct users are plain counts.
    staff = P.employee_departments(employees, departments).groupBy("employee_id", "department_name").agg(
        F.count("*").alias("copies"))
    sums = each.join(staff, "employee_id").groupBy("department_name").agg(*(
        column for name in ("before", "after") for column in (
            to_double(F.sum(F.col(f"spend_{name}") * F.col("copies").cast("decimal(10,0)"))).alias(f"spend_{name}"),
            F.sum(F.col(f"rows_{name}") * F.col("copies")).alias(f"rows_{name}"),
            F.count_if(F.col(f"rows_{name}") > 0).alias(f"users_{name}"))))
    one_year = (F.col("rows_before") == 0) | (F.col("rows_after") == 0)
    often = {name: F.col(f"rows_{name}") / F.col(f"users_{name}") for name in ("before", "after")}
    price = {name: F.col(f"spend_{name}") / F.col(f"rows_{name}") for name in ("before", "after")}
    return sums.select(
        "department_name", "spend_before", "spend_after", "users_before", "users_after",
        F.when(one_year, F.col("spend_after") - F.col("spend_before")).otherwise(
            (F.col("users_after") - F.col("users_before")) * often["before"] * price["before"]).alias("users_effect"),
        F.when(one_year, 0.0).otherwise(
            F.col("users_after") * (often["after"] - often["before"]) * price["before"]).alias("frequency_effect"),
        F.when(one_year, 0.0).otherwise(F.col("rows_after") * (price["after"] - price["before"])).alias("amount_effect"))


def published_spend_changes(txns: DataFrame, employees: DataFrame, departments: DataFrame,
                            first_report: str = "2025-01-01 00:00:00", second_report: str = "2025-07-01 00:00:00") -> DataFrame:
    """Department figures that differ between two report times (UTC), split into new and corrected transactions.

    Each report knows the rows loaded by then, every transaction at its newest version.  A correction that moves a
    transaction to another month or department lowers its old group and raises its new one.  The log is reduced
    once for both reports.  The second report must not be the earlier one.
    Columns: month, department_name, spend_before, added, corrected, spend_after.
    """
    if second_report < first_report:
        raise ValueError(f"the second report ({second_report}) is before the first ({first_report})")
    amount = F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))
    early = F.when(F.col("loaded_at") <= utc_instant(first_report), F.col("loaded_at"))
    version = F.struct("employee_id", month_start("txn_date").alias("month"), amount.alias("amount"))
    both = txns.where(F.col("loaded_at") <= utc_instant(second_report)).groupBy("txn_id").agg(
        F.max_by(version, early).alias("old"), F.max_by(version, "loaded_at").alias("new"))
    zero, known = F.lit(0).cast("decimal(18,2)"), F.col("old").isNotNull()

    def part(side: str, before, added, corrected, after):
        return F.struct(F.col(f"{side}.employee_id").alias("employee_id"), F.col(f"{side}.month").alias("month"),
                        before.alias("spend_before"), added.alias("added"),
                        corrected.cast("decimal(18,2)").alias("corrected"), after.alias("spend_after"))

    new, old = F.col("new.amount"), F.coalesce("old.amount", zero)
    parts = F.array(part("old", old, zero, -old, zero),
                    part("new", zero, F.when(known, zero).otherwise(new), F.when(known, new).otherwise(zero), new))
    names = ["spend_before", "added", "corrected", "spend_after"]
    moves = both.select(F.inline(parts)).where("employee_id IS NOT NULL").groupBy("employee_id", "month").agg(
        *(F.sum(c).alias(c) for c in names))
    staff = P.employee_departments(employees, departments).select("employee_id", "department_name")
    changes = moves.join(staff, "employee_id").groupBy("month", "department_name").agg(*(F.sum(c).alias(c) for c in names))
    return changes.where("added <> 0 OR corrected <> 0").select("month", "department_name", *(to_double(c).alias(c) for c in names))


def best_cuts(values: list[Fraction]) -> tuple[int, ...]:
    """Where to cut a series into periods of steady level, as positions of the periods' first values.

    Least are the squared deviations from the periods' means, plus 2 s ln(n) per cut with s half the mean squared
    step between neighbours.  Equal costs go to fewer, then to earlier cuts; sums are exact, so ties are found.
    """
    n = len(values)
    if n < 2 * LEAST_PERIOD:
        return ()
    penalty = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) * Fraction(log(n))
    sums, squares = [Fraction(0)], [Fraction(0)]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    # The best cost, number of cuts and cuts of each beginning of the series.
    best = {0: (-penalty, -1, ())}
    for end in range(LEAST_PERIOD, n + 1):
        best[end] = min((cost + penalty + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start),
                         count + 1, cuts + (start,) * (start > 0))
                        for start, (cost, count, cuts) in best.items() if end - start >= LEAST_PERIOD)
    return best[n][2]


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("month")
    values = [Fraction(v) for v in series["total"]]
    cuts = best_cuts(values)
    edges = [0, *cuts, len(values)]
    means = [float(sum(values[a:b]) / (b - a)) for a, b in zip(edges, edges[1:])]
    # Without cuts the columns are empty, and only objects then pass for dates.
    return pd.DataFrame({"department_name": series["department_name"].iloc[0],
                         "shift_month": pd.Series([series["month"].iloc[c] for c in cuts], dtype=object),
                         "level_before": means[:-1], "level_after": means[1:]})


def spend_level_shifts(txns: DataFrame, employees: DataFrame, departments: DataFrame,
                       first_month: str = DEFAULT_FIRST_MONTH, before: str = DEFAULT_BEFORE) -> DataFrame:
    """Months in which a department's spend moved to a lastingly higher or lower level.

    Works on the file-job monthly panel; a department's series has one row per month, so it fits in a task.
    Columns: department_name, shift_month, level_before, level_after.
    """
    dated = txns.where((F.col("txn_date") >= F.lit(first_month).cast("date")) & (F.col("txn_date") < F.lit(before).cast("date")))
    return P.local_panel(dated, employees, departments).groupBy("department_name").applyInPandas(
        _shifts, "department_name string, shift_month date, level_before double, level_after double")


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------

SPEND_GROWTH_DRIVERS_SQL = """
WITH c AS (SELECT * FROM benefit_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1),
j AS (SELECT department_name, c.employee_id, amount, txn_date >= DATE '2024-09-01' AS late
      FROM c JOIN employees e ON c.employee_id = e.employee_id JOIN departments d ON e.department_id = d.department_id
      WHERE amount IS NOT NULL AND txn_date >= DATE '2023-09-01' AND txn_date < DATE '2025-09-01'),
s AS (SELECT department_name, CAST(coalesce(sum(amount) FILTER (WHERE NOT late), 0) AS DOUBLE) AS s0,
             CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS DOUBLE) AS s1,
             count(DISTINCT employee_id) FILTER (WHERE NOT late) AS u0, count(DISTINCT employee_id) FILTER (WHERE late) AS u1,
             count(*) FILTER (WHERE NOT late) AS n0, count(*) FILTER (WHERE late) AS n1
      FROM j GROUP BY 1)
SELECT department_name, s0 AS spend_before, s1 AS spend_after, u0 AS users_before, u1 AS users_after,
       CASE WHEN n0 = 0 OR n1 = 0 THEN s1 - s0 ELSE (u1 - u0) * s0 / u0 END AS users_effect,
       CASE WHEN n0 = 0 OR n1 = 0 THEN 0 ELSE u1 * (n1 / u1 - n0 / u0) * s0 / n0 END AS frequency_effect,
       CASE WHEN n0 = 0 OR n1 = 0 THEN 0 ELSE n1 * (s1 / n1 - s0 / n0) END AS amount_effect
FROM s
"""

PUBLISHED_SPEND_CHANGES_SQL = """
WITH a AS (SELECT * FROM benefit_txns WHERE loaded_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1),
b AS (SELECT * FROM benefit_txns WHERE loaded_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1),
m AS (SELECT employee_id, txn_date, amount AS s0, 0 AS added, -amount AS corrected, 0 AS s1 FROM a
      UNION ALL
      SELECT b.employee_id, b.txn_date, 0, CASE WHEN a.txn_id IS NULL THEN b.amount END,
             CASE WHEN a.txn_id IS NOT NULL THEN b.amount END, b.amount
      FROM b LEFT JOIN a ON a.txn_id = b.txn_id),
g AS (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, department_name, coalesce(sum(s0), 0) AS s0,
             coalesce(sum(added), 0) AS added, coalesce(sum(corrected), 0) AS corrected, coalesce(sum(s1), 0) AS s1
      FROM m JOIN employees e ON m.employee_id = e.employee_id JOIN departments d ON e.department_id = d.department_id
      GROUP BY 1, 2)
SELECT month, department_name, CAST(s0 AS DOUBLE) AS spend_before, CAST(added AS DOUBLE) AS added,
       CAST(corrected AS DOUBLE) AS corrected, CAST(s1 AS DOUBLE) AS spend_after
FROM g WHERE added <> 0 OR corrected <> 0
"""
