"""Versioned transaction log: current versions, point-in-time views, restatements.

The transaction table is a load log: a transaction id may be loaded again
with other values, and a row may be repeated verbatim.  Rows equal in
(txn_id, loaded_at) are identical copies.  All reductions here are grouped
aggregations, which combine map-side, so a transaction id with very many
copies never lands in one task as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.dates import utc_instant

TXN_COLUMNS = ["txn_id", "employee_id", "benefit_id", "txn_date", "amount", "loaded_at", "memo"]


def _fixed_width(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType))


def current_versions(txns: DataFrame, key: str = "txn_id", version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``; copies collapse.

    Fixed-width columns are picked with ``max_by`` in one hash aggregation
    (combined map-side, so a key with very many copies stays cheap).  Rows
    tied on ``version`` are identical, so every column comes from the same
    version.  Variable-width columns (the memo) are taken from the rows
    where they are present, reduced to their newest row per ``key``, joined
    back on ``key`` and kept where that row is the chosen version.  Both sides
    are grouped by the join key, so the log is shuffled once.  Column order is kept.
    """
    others = [f for f in txns.schema.fields if f.name not in (key, version)]
    fixed = [f.name for f in others if _fixed_width(f.dataType)]
    varying = [f.name for f in others if not _fixed_width(f.dataType)]
    latest = txns.groupBy(key).agg(F.max(version).alias(version),
                                   *[F.max_by(c, version).alias(c) for c in fixed])
    if varying:
        present = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in varying])
        texts = (txns.where(present).groupBy(key)
                 .agg(F.max(version).alias("_present"), *[F.max_by(c, version).alias(c) for c in varying]))
        latest = latest.join(texts, key, "left").withColumns(
            {c: F.when(F.col("_present") == F.col(version), F.col(c)) for c in varying})
    return latest.select(*txns.columns)


def as_of(txns: DataFrame, loaded_at_or_before: str | Column) -> DataFrame:
    """Current versions among rows loaded at or before the given instant (text is read as UTC)."""
    cutoff = utc_instant(loaded_at_or_before) if isinstance(loaded_at_or_before, str) else loaded_at_or_before
    return current_versions(txns.where(F.col("loaded_at") <= cutoff))


def restated_versions(txns: DataFrame) -> DataFrame:
    """Transactions loaded with more than one distinct row, with first and latest amounts.

    Columns: txn_id, versions, first_loaded_at, last_loaded_at, first_amount, last_amount.
    """
    distinct_rows = txns.groupBy("txn_id", "loaded_at").agg(F.max("amount").alias("amount"))
    per_txn = distinct_rows.groupBy("txn_id").agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("amount", "loaded_at").alias("first_amount"),
        F.max_by("amount", "loaded_at").alias("last_amount"))
    return per_txn.where(F.col("versions") > 1)


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------

CURRENT_TXNS_SQL = """
SELECT txn_id, employee_id, benefit_id, txn_date, amount, loaded_at AT TIME ZONE 'UTC' AS loaded_at, memo
FROM benefit_txns
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1
"""

RESTATED_TRANSACTIONS_SQL = """
WITH d AS (SELECT txn_id, loaded_at, max(amount) AS amount FROM benefit_txns GROUP BY 1, 2),
w AS (SELECT *, min(loaded_at) OVER (PARTITION BY txn_id) AS mn, max(loaded_at) OVER (PARTITION BY txn_id) AS mx
      FROM d)
SELECT txn_id, CAST(count(*) AS BIGINT) AS versions, min(loaded_at) AT TIME ZONE 'UTC' AS first_loaded_at,
       max(loaded_at) AT TIME ZONE 'UTC' AS last_loaded_at,
       max(CASE WHEN loaded_at = mn THEN amount END) AS first_amount,
       max(CASE WHEN loaded_at = mx THEN amount END) AS last_amount
FROM w GROUP BY txn_id HAVING count(*) > 1
"""
