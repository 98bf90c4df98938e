"""Data-quality checks on the transaction log and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import month_start, next_month_start, utc_date, utc_midnight
from spendlens.functions.money import round_money, to_double
from spendlens.functions.text import normalize_name
from spendlens.operators.joins import flag_match, join_dimension, join_rows, near_by_key, union_all

EARLIEST_VALID_DATE = "2000-01-01"
LATE_AFTER_DAYS = 31


def _unpivot_counts(one_row: DataFrame) -> DataFrame:
    """Turn a one-row table of named counts into (check, rows) rows."""
    cols = one_row.columns
    return one_row.unpivot([], cols, "check", "rows").select(
        "check", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def txn_quality_summary(txns: DataFrame, employees: DataFrame, benefits: DataFrame) -> DataFrame:
    """Count transaction rows failing each check, repeats included.

    Columns: check, rows.  Every check appears, with 0 when nothing fails.
    Two passes over the transactions: one aggregation per (employee_id,
    benefit_id) carries every row-level count (the result is dimension-sized
    and is then flagged against the known ids), and one per (txn_id,
    loaded_at) gives repeated rows and restated ids.
    """
    loaded_day = utc_date("loaded_at")
    late = F.col("loaded_at") > utc_midnight(F.date_add("txn_date", LATE_AFTER_DAYS))
    out_of_range = (F.col("txn_date") < F.lit(EARLIEST_VALID_DATE).cast("date")) | (F.col("txn_date") > loaded_day)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    row_checks = {
        "null_txn_date": F.col("txn_date").isNull(),
        "txn_date_out_of_range": out_of_range,
        "null_amount": F.col("amount").isNull(),
        "negative_amount": F.col("amount") < 0,
        "late_rows": late,
    }
    per_keys = txns.groupBy("employee_id", "benefit_id").agg(
        F.count(F.lit(1)).alias("rows"), *[count_if(c).alias(n) for n, c in row_checks.items()])
    flagged = flag_match(flag_match(per_keys, employees, "employee_id", "_emp_ok"), benefits, "benefit_id", "_ben_ok")
    n = F.col("rows")
    basics = flagged.agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("employee_id").isNull(), n).otherwise(0)).alias("null_employee_id"),
        F.sum(F.when(F.col("employee_id").isNotNull() & ~F.col("_emp_ok"), n).otherwise(0))
        .alias("unknown_employee_id"),
        F.sum(F.when(F.col("benefit_id").isNull(), n).otherwise(0)).alias("null_benefit_id"),
        F.sum(F.when(F.col("benefit_id").isNotNull() & ~F.col("_ben_ok"), n).otherwise(0))
        .alias("unknown_benefit_id"),
        *[F.sum(name).alias(name) for name in row_checks])
    # Rows equal in (txn_id, loaded_at) are copies, so distinct rows are distinct pairs.
    pairs = near_by_key(txns.select("txn_id", "loaded_at"), "txn_id").groupBy("txn_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("n"))
    versions = pairs.groupBy("txn_id").agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("n"))
    repeats = versions.agg(F.sum(F.col("n") - F.col("versions")).alias("repeated_rows"),
                           F.sum(F.when(F.col("versions") > 1, 1).otherwise(0)).alias("restated_txn_ids"))
    return union_all([_unpivot_counts(basics), _unpivot_counts(repeats)])


def late_arrivals_by_month(txns: DataFrame) -> DataFrame:
    """Per spend month: rows, rows loaded after the month closed, and their summed amount.

    Columns: month, rows, late_rows, late_amount.
    """
    dated = txns.where(F.col("txn_date").isNotNull()).withColumn("month", month_start("txn_date"))
    is_late = F.col("loaded_at") >= next_month_start("month")
    zero = F.lit(0).cast("decimal(18,2)")
    agg = dated.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(F.when(is_late, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.coalesce(F.sum(F.when(is_late, F.col("amount"))), zero).alias("late_amount"))
    return agg.select("month", "rows", "late_rows", to_double(round_money("late_amount")).alias("late_amount"))


def orphan_transactions(txns: DataFrame, employees: DataFrame, departments: DataFrame,
                        benefits: DataFrame) -> DataFrame:
    """Transaction rows whose employee, benefit or employee's department is missing.

    Columns: txn_id, loaded_at, employee_id, benefit_id, missing_employee,
    missing_benefit, missing_department.  Repeated rows stay repeated.
    """
    dept_ids = departments.select("department_id").distinct().withColumn("_dept_ok", F.lit(True))
    emp_status = (join_dimension(employees.select("employee_id", "department_id"), dept_ids, "department_id", "left")
                  .groupBy("employee_id")
                  .agg(F.max(F.coalesce(F.col("_dept_ok"), F.lit(False))).alias("_dept_ok")))
    rows = txns.select("txn_id", "loaded_at", "employee_id", "benefit_id")
    with_emp = join_rows(rows, emp_status, "employee_id", "left")
    flagged = flag_match(with_emp, benefits, "benefit_id", "_ben_ok")
    missing_emp = F.col("_dept_ok").isNull()
    out = flagged.select(
        "txn_id", "loaded_at", "employee_id", "benefit_id",
        missing_emp.alias("missing_employee"),
        (~F.col("_ben_ok")).alias("missing_benefit"),
        (~missing_emp & ~F.col("_dept_ok")).alias("missing_department"))
    return out.where(F.col("missing_employee") | F.col("missing_benefit") | F.col("missing_department"))


def duplicate_keys(table: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row: copies and distinct full-row variants."""
    agg = table.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.countDistinct(F.struct(*table.columns)).cast("long").alias("variants"))
    return agg.where(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("long").alias("key_id"), "copies", "variants")


def duplicate_dimension_keys(employees: DataFrame, departments: DataFrame, benefits: DataFrame) -> DataFrame:
    """Duplicate keys of the three dimensions.  Columns: table_name, key_id, copies, variants."""
    return union_all([duplicate_keys(employees, "employee_id", "employees"),
                      duplicate_keys(departments, "department_id", "departments"),
                      duplicate_keys(benefits, "benefit_id", "benefits")])


def shared_names(table: DataFrame, key: str, name: str, table_name: str) -> DataFrame:
    """Normalised names held by more than one distinct id, with their distinct spellings."""
    named = table.where(F.col(name).isNotNull()).select(
        F.col(key).alias("_id"), F.col(name).alias("_raw"), normalize_name(name).alias("normalized_name"))
    agg = named.groupBy("normalized_name").agg(
        F.countDistinct("_id").cast("long").alias("ids"),
        F.countDistinct("_raw").cast("long").alias("spellings"))
    return agg.where(F.col("ids") > 1).select(F.lit(table_name).alias("table_name"), "normalized_name",
                                             "ids", "spellings")


def shared_dimension_names(departments: DataFrame, benefits: DataFrame) -> DataFrame:
    """Department and benefit names shared by several ids, exactly or after normalising.

    Columns: table_name, normalized_name, ids, spellings.
    """
    return union_all([shared_names(departments, "department_id", "department_name", "departments"),
                      shared_names(benefits, "benefit_id", "benefit_name", "benefits")])


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table, in one Spark job.  Columns: table_name, rows, columns."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("long").alias("columns"))
        for name, df in tables.items()]
    return union_all(parts)


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------

TXN_QUALITY_SUMMARY_SQL = """
WITH t AS (SELECT *, loaded_at AT TIME ZONE 'UTC' AS loaded_utc FROM benefit_txns),
pairs AS (SELECT txn_id, loaded_at, count(*) AS n FROM benefit_txns GROUP BY 1, 2),
per_txn AS (SELECT txn_id, count(*) AS v FROM pairs GROUP BY 1),
c AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE employee_id IS NULL) AS null_employee_id,
    count(*) FILTER (WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees))
      AS unknown_employee_id,
    count(*) FILTER (WHERE benefit_id IS NULL) AS null_benefit_id,
    count(*) FILTER (WHERE benefit_id IS NOT NULL AND benefit_id NOT IN (SELECT benefit_id FROM benefits))
      AS unknown_benefit_id,
    count(*) FILTER (WHERE txn_date IS NULL) AS null_txn_date,
    count(*) FILTER (WHERE txn_date < DATE '2000-01-01' OR txn_date > CAST(loaded_utc AS DATE))
      AS txn_date_out_of_range,
    count(*) FILTER (WHERE amount IS NULL) AS null_amount,
    count(*) FILTER (WHERE amount < 0) AS negative_amount,
    count(*) FILTER (WHERE loaded_utc > CAST(txn_date AS TIMESTAMP) + INTERVAL 31 DAY) AS late_rows,
    (SELECT sum(n - 1) FROM pairs) AS repeated_rows,
    (SELECT count(*) FROM per_txn WHERE v > 1) AS restated_txn_ids
  FROM t
)
SELECT "check", CAST(coalesce("rows", 0) AS BIGINT) AS "rows"
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME "check" VALUE "rows")
"""

LATE_ARRIVALS_BY_MONTH_SQL = """
WITH t AS (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, amount,
                  (loaded_at AT TIME ZONE 'UTC') >= CAST(CAST(date_trunc('month', txn_date) AS DATE)
                      + INTERVAL 1 MONTH AS TIMESTAMP) AS late
           FROM benefit_txns WHERE txn_date IS NOT NULL)
SELECT month, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(coalesce(round(sum(amount) FILTER (WHERE late), 2), 0) AS DOUBLE) AS late_amount
FROM t GROUP BY month
"""

ORPHAN_TRANSACTIONS_SQL = """
WITH es AS (SELECT e.employee_id, bool_or(d.department_id IS NOT NULL) AS dept_ok
            FROM employees e LEFT JOIN departments d ON e.department_id = d.department_id GROUP BY 1),
r AS (SELECT t.txn_id, t.loaded_at AT TIME ZONE 'UTC' AS loaded_at, t.employee_id, t.benefit_id,
             es.employee_id IS NULL AS missing_employee,
             t.benefit_id IS NULL OR t.benefit_id NOT IN (SELECT benefit_id FROM benefits) AS missing_benefit,
             es.employee_id IS NOT NULL AND NOT es.dept_ok AS missing_department
      FROM benefit_txns t LEFT JOIN es ON t.employee_id = es.employee_id)
SELECT * FROM r WHERE missing_employee OR missing_benefit OR missing_department
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'employees' AS table_name, employee_id AS key_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT row(employee_id, full_name, department_id, job_title, hire_date, salary)) AS BIGINT)
         AS variants
FROM employees GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'departments', department_id, count(*), count(DISTINCT row(department_id, department_name, manager))
FROM departments GROUP BY department_id HAVING count(*) > 1
UNION ALL
SELECT 'benefits', benefit_id, count(*), count(DISTINCT row(benefit_id, benefit_name, kind))
FROM benefits GROUP BY benefit_id HAVING count(*) > 1
"""

SHARED_DIMENSION_NAMES_SQL = """
WITH n AS (
  SELECT 'departments' AS table_name, department_id AS id, department_name AS raw FROM departments
  WHERE department_name IS NOT NULL
  UNION ALL
  SELECT 'benefits', benefit_id, benefit_name FROM benefits WHERE benefit_name IS NOT NULL
), m AS (SELECT *, lower(trim(regexp_replace(nfc_normalize(raw), '\\s+', ' ', 'g'))) AS normalized_name FROM n)
SELECT table_name, normalized_name, CAST(count(DISTINCT id) AS BIGINT) AS ids,
       CAST(count(DISTINCT raw) AS BIGINT) AS spellings
FROM m GROUP BY 1, 2 HAVING count(DISTINCT id) > 1
"""

TABLE_PROFILE_SQL = """
SELECT 'benefit_txns' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(7 AS BIGINT) AS columns
FROM benefit_txns
UNION ALL SELECT 'employees', count(*), 6 FROM employees
UNION ALL SELECT 'departments', count(*), 3 FROM departments
UNION ALL SELECT 'benefits', count(*), 3 FROM benefits
UNION ALL SELECT 'txn_landing', count(*), 5 FROM txn_landing
"""
