"""Incremental refresh of the stored monthly department KPI.

The store holds the KPI table partitioned by month and a load high-water
mark (the greatest ``loaded_at`` already applied).  A run reads only rows
loaded after the mark to find the months they touch, recomputes exactly
those months from every row loaded up to the new mark (shares are per
month, so a month is always recomputed whole), overwrites only those month
partitions, and then advances the mark.  A run with no new rows changes
nothing; a run that fails before the mark is written is simply repeated.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.dates import month_start
from spendlens.plans import kpis
from spendlens.sources.paths import is_dir

STORE_SCHEMA = T.StructType([
    T.StructField("department_name", T.StringType()), T.StructField("total_spend", T.DoubleType()),
    T.StructField("share_pct", T.DoubleType()), T.StructField("month", T.DateType())])
MARK_SCHEMA = T.StructType([T.StructField("high_water", T.LongType())])


def _paths(store: str) -> tuple[str, str]:
    return os.path.join(store, "monthly"), os.path.join(store, "high_water")


def read_high_water(spark: SparkSession, store: str):
    """The stored load high-water mark in microseconds since 1970 (UTC), or None before the first run."""
    _, mark_path = _paths(store)
    if not is_dir(spark, mark_path):
        return None
    rows = spark.read.schema(MARK_SCHEMA).parquet(mark_path).collect()
    return rows[0]["high_water"] if rows else None


def stored_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored KPI (month, department_name, total_spend, share_pct)."""
    table_path, _ = _paths(store)
    if not is_dir(spark, table_path):
        return spark.createDataFrame([], STORE_SCHEMA).select("month", "department_name", "total_spend", "share_pct")
    return spark.read.schema(STORE_SCHEMA).parquet(table_path).select(
        "month", "department_name", "total_spend", "share_pct")


def _in_months(months: list) -> F.Column:
    """Predicate on txn_date selecting the given months as date ranges (pushed to the scan)."""
    conds = []
    for m in months:
        if m is None:
            conds.append(F.col("txn_date").isNull())
        else:
            start = F.lit(m).cast("date")
            conds.append((F.col("txn_date") >= start) & (F.col("txn_date") < F.add_months(start, 1)))
    return reduce(lambda a, b: a | b, conds)


def refresh_monthly(spark: SparkSession, txns: DataFrame, employees: DataFrame, departments: DataFrame,
                    store: str) -> DataFrame:
    """Apply rows loaded since the stored mark; return the stored table afterwards."""
    table_path, mark_path = _paths(store)
    mark = read_high_water(spark, store)
    new = txns if mark is None else txns.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
    summary = new.agg(F.unix_micros(F.max("loaded_at")).alias("hw"),
                      F.collect_set(month_start("txn_date")).alias("months"),
                      F.max(F.col("txn_date").isNull().cast("int")).alias("null_month")).collect()[0]
    if summary["hw"] is None:
        return stored_table(spark, store)
    months = list(summary["months"]) + ([None] if summary["null_month"] == 1 else [])
    loaded = txns.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(summary["hw"]))).where(_in_months(months))
    recomputed = kpis.monthly_department_spend(loaded, employees, departments)
    (recomputed.select("department_name", "total_spend", "share_pct", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(table_path))
    _write_mark(spark, mark_path, summary["hw"])
    return stored_table(spark, store)


def _write_mark(spark: SparkSession, mark_path: str, high_water) -> None:
    """Advance the high-water mark; written last, so an interrupted run is simply repeated."""
    spark.createDataFrame([(high_water,)], MARK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(mark_path)
