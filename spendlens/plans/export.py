"""Entry-point jobs that write KPI files, and the CSV round trip.

``kpi_export_warehouse`` runs the three warehouse KPIs and stops at the
first failure; ``kpi_export_local`` runs the three file-job KPIs, reports a
status per KPI and carries on after a failure.  Outputs are overwritten,
never appended to.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.money import round_money, to_double
from spendlens.operators.windows import moving_average_rounded
from spendlens.plans import kpis
from spendlens.plans import panel as P
from spendlens.session import materialize
from spendlens.sources.files import read_csv, run_sql_file, write_csv
from spendlens.sources.tables import load_delimited_tables

MONTHLY_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("department_name", T.StringType()),
    T.StructField("total_spend", T.DoubleType()), T.StructField("share_pct", T.DoubleType())])

MONTHLY_LOCAL_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("department_name", T.StringType()),
    T.StructField("total_spend", T.DoubleType())])

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
MONTHLY_SQL_FILE = os.path.join(SQL_DIR, "monthly_department_spend.sql")


def kpi_export_warehouse(spark: SparkSession, tables, out_dir: str) -> DataFrame:
    """Write monthly_department_spend, top_spenders_by_benefit and department_moving_average.

    The monthly aggregate is computed once and materialised for both monthly
    KPIs.  A failure propagates and stops the remaining KPIs.  Returns one
    (kpi, rows) row per KPI written.
    """
    totals = materialize(P.department_month_totals(tables.txns, tables.employees, tables.departments))
    monthly = kpis.monthly_from_totals(totals)
    rounded = totals.withColumn("total_spend", round_money("total"))
    moving = moving_average_rounded(rounded, ["department_name"], "month", "total_spend", "moving_avg_3m").select(
        "department_name", "month", to_double("total_spend").alias("total_spend"),
        to_double("moving_avg_3m").alias("moving_avg_3m"))
    steps = [
        ("monthly_department_spend", lambda: monthly),
        ("top_spenders_by_benefit", lambda: kpis.top_spenders_by_benefit(tables.txns, tables.employees,
                                                                         tables.benefits)),
        ("department_moving_average", lambda: moving),
    ]
    written = []
    for name, build in steps:
        written.append((name, write_csv(build(), os.path.join(out_dir, name))))
    return spark.createDataFrame(written, "kpi string, rows long")


def kpi_export_local(spark: SparkSession, tables, out_dir: str) -> DataFrame:
    """Write the three file-job KPIs, one status row per KPI; a failure does not stop the others.

    The moving average is computed from the monthly file written in this
    same run; if that KPI failed, the moving average fails too instead of
    reading an older file.  Returns (kpi, rows, error).
    """
    status = []
    monthly_path = os.path.join(out_dir, "monthly_department_spend_local")
    monthly_ok = False

    def run(name, build):
        try:
            rows = write_csv(build(), os.path.join(out_dir, name))
            status.append((name, rows, None))
            return True
        except Exception as exc:
            status.append((name, None, f"{type(exc).__name__}: {exc}"))
            return False

    monthly_ok = run("monthly_department_spend_local",
                     lambda: kpis.monthly_department_spend_local(tables.txns, tables.employees, tables.departments))

    def moving():
        if not monthly_ok:
            raise FileNotFoundError(f"monthly output of this run is missing: {monthly_path}")
        return kpis.monthly_moving_average_local(read_csv(spark, monthly_path, MONTHLY_LOCAL_SCHEMA))

    run("monthly_moving_average_local", moving)
    run("top_spenders_by_benefit_local",
        lambda: kpis.top_spenders_by_benefit_local(tables.txns, tables.employees, tables.benefits))
    return spark.createDataFrame(status, "kpi string, rows long, error string")


MOVING_LOCAL_SCHEMA = T.StructType([*MONTHLY_LOCAL_SCHEMA.fields, T.StructField("moving_avg_3m", T.DoubleType())])
TOP_LOCAL_SCHEMA = T.StructType([
    T.StructField("benefit_name", T.StringType()), T.StructField("employee_id", T.LongType()),
    T.StructField("full_name", T.StringType()), T.StructField("total_spend", T.DoubleType()),
    T.StructField("pos", T.LongType())])
LOCAL_KPIS = {"monthly_department_spend_local": MONTHLY_LOCAL_SCHEMA, "monthly_moving_average_local": MOVING_LOCAL_SCHEMA,
              "top_spenders_by_benefit_local": TOP_LOCAL_SCHEMA}
STACKED_COLUMNS = {"month": "date", "group_name": "string", "employee_id": "long", "full_name": "string",
                   "total_spend": "double", "moving_avg_3m": "double", "pos": "long"}


def kpi_export_local_from_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Build the three file-job KPIs from raw semicolon text files and return what was written, in one table.

    Writes each KPI and ``status`` (rows written or the error of each KPI) as CSV below
    ``out_dir``; a KPI that failed, for example because its file is missing, has no rows here.
    Columns: kpi, month, group_name (department or benefit), employee_id, full_name,
    total_spend, moving_avg_3m, pos; NULL where a KPI has no such column.
    """
    status = kpi_export_local(spark, load_delimited_tables(spark, folder), out_dir)
    write_csv(status, os.path.join(out_dir, "status"), single_file=True)
    written = {r["kpi"] for r in status.collect() if r["error"] is None}

    def stacked(kpi: str, schema: T.StructType) -> DataFrame:
        rows = read_csv(spark, os.path.join(out_dir, kpi), schema) if kpi in written else spark.createDataFrame([], schema)
        rows = rows.withColumnsRenamed({"department_name": "group_name", "benefit_name": "group_name"})
        return rows.select(F.lit(kpi).alias("kpi"), *(
            (F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in STACKED_COLUMNS.items()))

    return reduce(DataFrame.union, (stacked(kpi, schema) for kpi, schema in LOCAL_KPIS.items()))


def kpi_csv_roundtrip(spark: SparkSession, tables, out_dir: str) -> DataFrame:
    """Write the warehouse monthly KPI as CSV and read it back with typed columns."""
    path = os.path.join(out_dir, "monthly_department_spend")
    write_csv(kpis.monthly_department_spend(tables.txns, tables.employees, tables.departments), path)
    return read_csv(spark, path, MONTHLY_SCHEMA)


def sql_file_monthly_spend(spark: SparkSession, tables, from_date: dt.date = dt.date(2024, 1, 1),
                           to_date: dt.date = dt.date(2025, 1, 1), sql_file: str = MONTHLY_SQL_FILE) -> DataFrame:
    """Run the monthly KPI from its SQL file, table names and date range bound as parameters."""
    suffix = uuid.uuid4().hex[:8]
    names = {}
    try:
        for param, df in (("txns_table", tables.txns), ("employees_table", tables.employees),
                          ("departments_table", tables.departments)):
            view = f"{param}_{suffix}"
            df.createOrReplaceTempView(view)
            names[param] = view
        return run_sql_file(spark, sql_file, from_date=from_date, to_date=to_date, **names)
    finally:
        for view in names.values():
            spark.catalog.dropTempView(view)


SQL_FILE_MONTHLY_SPEND_SQL = kpis.MONTHLY_DEPARTMENT_SPEND_SQL.replace(
    "FROM benefit_txns t",
    "FROM (SELECT * FROM benefit_txns WHERE txn_date >= DATE '2024-01-01' AND txn_date < DATE '2025-01-01') t")

KPI_EXPORT_WAREHOUSE_SQL = f"""
SELECT 'monthly_department_spend' AS kpi, CAST(count(*) AS BIGINT) AS rows FROM ({kpis.MONTHLY_DEPARTMENT_SPEND_SQL})
UNION ALL
SELECT 'top_spenders_by_benefit', count(*) FROM ({kpis.TOP_SPENDERS_BY_BENEFIT_SQL})
UNION ALL
SELECT 'department_moving_average', count(*) FROM ({kpis.DEPARTMENT_MOVING_AVERAGE_SQL})
"""

KPI_EXPORT_LOCAL_SQL = f"""
SELECT 'monthly_department_spend_local' AS kpi, CAST(count(*) AS BIGINT) AS rows, CAST(NULL AS VARCHAR) AS error
FROM ({kpis.MONTHLY_DEPARTMENT_SPEND_LOCAL_SQL})
UNION ALL
SELECT 'monthly_moving_average_local', count(*), NULL FROM ({kpis.MONTHLY_MOVING_AVERAGE_LOCAL_SQL})
UNION ALL
SELECT 'top_spenders_by_benefit_local', count(*), NULL FROM ({kpis.TOP_SPENDERS_BY_BENEFIT_LOCAL_SQL})
"""

KPI_EXPORT_LOCAL_FROM_FILES_SQL = f"""
SELECT 'monthly_department_spend_local' AS kpi, month, department_name AS group_name, CAST(NULL AS BIGINT) AS employee_id,
       CAST(NULL AS VARCHAR) AS full_name, total_spend, CAST(NULL AS DOUBLE) AS moving_avg_3m, CAST(NULL AS BIGINT) AS pos
FROM ({kpis.MONTHLY_DEPARTMENT_SPEND_LOCAL_SQL})
UNION ALL
SELECT 'monthly_moving_average_local', month, department_name, NULL, NULL, total_spend, moving_avg_3m, NULL
FROM ({kpis.MONTHLY_MOVING_AVERAGE_LOCAL_SQL})
UNION ALL
SELECT 'top_spenders_by_benefit_local', NULL, benefit_name, employee_id, full_name, total_spend, NULL, pos
FROM ({kpis.TOP_SPENDERS_BY_BENEFIT_LOCAL_SQL})
"""
