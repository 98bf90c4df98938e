"""Ingest of inbound spend files and merging them into the transaction table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.joins import near_by_key
from spendlens.sources import landing as L

MERGED_COLUMNS = ["txn_id", "employee_id", "benefit_id", "txn_date", "amount", "updated_at", "source"]


def ingest_landing(landing: DataFrame) -> DataFrame:
    """Typed transactions from accepted inbound lines (one row per accepted line)."""
    return L.accepted_rows(L.classify_lines(landing))


def ingest_landing_files(spark: SparkSession, landing: DataFrame, out_dir: str) -> DataFrame:
    """Parse inbound lines once, write ``accepted/`` (typed transactions) and ``quarantine/``
    (rejected lines with reasons) as Parquet under ``out_dir``, and return the accepted table."""
    classified = L.classify_lines(landing).persist()
    accepted_path = os.path.join(out_dir, "accepted")
    try:
        L.accepted_rows(classified).write.mode("overwrite").parquet(accepted_path)
        L.rejected_lines(classified).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    finally:
        classified.unpersist()
    return spark.read.parquet(accepted_path)


def landing_quarantine(landing: DataFrame) -> DataFrame:
    """Rejected inbound lines with the first failing reason."""
    return L.rejected_lines(L.classify_lines(landing))


def landing_file_summary(landing: DataFrame) -> DataFrame:
    """Per-file line accounting: data = blank + accepted + rejected."""
    return L.file_summary(landing, L.classify_lines(landing))


def merge_candidates(base: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stack stored rows and accepted inbound rows as upsert candidates.

    ``base`` is either the raw transaction table (with ``loaded_at``) or a
    previously merged table (with ``updated_at``, ``source`` and perhaps ``line_id``).
    """
    if "updated_at" in base.columns:
        line = F.col("line_id") if "line_id" in base.columns else F.lit(None).cast("long")
        stored = base.select("txn_id", "employee_id", "benefit_id", "txn_date", "amount", "updated_at", "source",
                             line.alias("line_id"))
    else:
        stored = base.select("txn_id", "employee_id", "benefit_id", "txn_date", "amount",
                             F.col("loaded_at").alias("updated_at"), F.lit("fact").alias("source"),
                             F.lit(None).cast("long").alias("line_id"))
    inbound = accepted.select("txn_id", "employee_id", "benefit_id", "txn_date", "amount",
                              F.col("received_at").alias("updated_at"), F.lit("landing").alias("source"),
                              "line_id")
    return stored.unionByName(inbound)


def upsert(base: DataFrame, accepted: DataFrame) -> DataFrame:
    """Merge accepted inbound rows into the stored ones; see :func:`newest`.

    Merging the same inbound rows into the result again changes nothing.
    """
    return newest(merge_candidates(base, accepted)).select(*MERGED_COLUMNS)


def newest(candidates: DataFrame) -> DataFrame:
    """Keep, per txn_id, the newest candidate: latest updated_at, then an inbound row, then the
    larger line id.  Columns: those of the merged table and ``line_id``.

    One hash aggregation, ordered by a single decimal of time, source and line id, over candidates
    dealt by txn_id: they are shuffled once, and a txn_id with very many candidates takes no more
    memory than others.
    """
    landing = (F.col("source") == "landing").cast("long")
    when = (F.unix_micros("updated_at") * 2 + landing).cast("decimal(19,0)")
    line = F.coalesce("line_id", F.lit(-1)).cast("decimal(19,0)")
    # Times the power of ten above every 64-bit line id.
    newer = (when * F.lit(str(10 ** 19)).cast("decimal(20,0)") + line).cast("decimal(38,0)")
    values = ["employee_id", "benefit_id", "txn_date", "amount", "updated_at", "_landing", "line_id"]
    best = near_by_key(candidates, "txn_id").withColumns({"_landing": landing, "_newer": newer}).groupBy("txn_id").agg(
        *[F.max_by(c, "_newer").alias(c) for c in values])
    return best.withColumn("source", F.when(F.col("_landing") == 1, "landing").otherwise("fact")).select(
        *MERGED_COLUMNS, "line_id")


def upsert_landing_into_txns(spark: SparkSession, txns: DataFrame, landing: DataFrame, out_dir: str) -> DataFrame:
    """Validate inbound lines, quarantine rejects, upsert accepted rows by txn_id and write the result.

    Writes ``quarantine/`` and ``merged/`` (Parquet, overwritten) under
    ``out_dir`` and returns the merged table as read back from storage.
    """
    classified = L.classify_lines(landing).persist()
    try:
        L.rejected_lines(classified).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
        merged = upsert(txns, L.accepted_rows(classified))
        merged_path = os.path.join(out_dir, "merged")
        merged.write.mode("overwrite").parquet(merged_path)
    finally:
        classified.unpersist()
    return spark.read.parquet(merged_path)


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------

_CLASSIFIED = r"""
WITH src AS (
  SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t0
  FROM txn_landing
), hdr AS (
  SELECT file_name,
         arg_min(list_transform(string_split(CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END,
                                             ';'), lambda x: trim(x)), line_id) AS h
  FROM src WHERE line_no = 1 GROUP BY file_name
), hp AS (
  SELECT file_name, h,
         len(h) = 5 AND list_sort(h) = ['amount', 'benefit_id', 'employee_id', 'txn_date', 'txn_id'] AS ok,
         list_position(h, 'txn_id') AS p_txn, list_position(h, 'employee_id') AS p_emp,
         list_position(h, 'benefit_id') AS p_ben, list_position(h, 'txn_date') AS p_day,
         list_position(h, 'amount') AS p_amt
  FROM hdr
), d AS (
  SELECT s.line_id, s.file_name, s.received_at, s.line_no, s.line, trim(s.t0) = '' AS blank,
         list_transform(string_split(s.t0, ';'), lambda x: trim(x)) AS f, coalesce(hp.ok, false) AS ok,
         hp.p_txn, hp.p_emp, hp.p_ben, hp.p_day, hp.p_amt
  FROM src s LEFT JOIN hp ON s.file_name = hp.file_name
  WHERE s.line_no > 1
), v AS (
  SELECT *, CASE WHEN len(f) = 5 AND ok THEN f[p_txn] END AS v_txn, CASE WHEN len(f) = 5 AND ok THEN f[p_emp] END AS v_emp,
         CASE WHEN len(f) = 5 AND ok THEN f[p_ben] END AS v_ben, CASE WHEN len(f) = 5 AND ok THEN f[p_day] END AS v_day,
         CASE WHEN len(f) = 5 AND ok THEN f[p_amt] END AS v_amt
  FROM d
), c AS (
  SELECT *, CASE WHEN blank THEN NULL
    WHEN NOT ok THEN 'bad_header'
    WHEN len(f) <> 5 THEN 'field_count'
    WHEN NOT (regexp_full_match(v_txn, '-?[0-9]+') AND TRY_CAST(v_txn AS BIGINT) IS NOT NULL) THEN 'bad_txn_id'
    WHEN NOT (v_emp = '' OR (regexp_full_match(v_emp, '-?[0-9]+') AND TRY_CAST(v_emp AS BIGINT) IS NOT NULL))
      THEN 'bad_employee_id'
    WHEN NOT (v_ben = '' OR (regexp_full_match(v_ben, '-?[0-9]+') AND TRY_CAST(v_ben AS BIGINT) IS NOT NULL))
      THEN 'bad_benefit_id'
    WHEN NOT (v_day = '' OR (regexp_full_match(v_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             AND TRY_CAST(v_day AS DATE) IS NOT NULL)) THEN 'bad_date'
    WHEN NOT (v_amt = '' OR regexp_full_match(v_amt, '-?[0-9]{1,16}(\.[0-9]{1,2})?')) THEN 'bad_amount'
  END AS reason
  FROM v
)"""

INGEST_LANDING_FILES_SQL = _CLASSIFIED + """
SELECT line_id, file_name, received_at AT TIME ZONE 'UTC' AS received_at, CAST(v_txn AS BIGINT) AS txn_id,
       CAST(nullif(v_emp, '') AS BIGINT) AS employee_id, CAST(nullif(v_ben, '') AS BIGINT) AS benefit_id,
       CAST(nullif(v_day, '') AS DATE) AS txn_date, CAST(nullif(v_amt, '') AS DECIMAL(18,2)) AS amount
FROM c WHERE NOT blank AND reason IS NULL
"""

LANDING_QUARANTINE_SQL = _CLASSIFIED + """
SELECT line_id, file_name, line_no, reason, line FROM c WHERE NOT blank AND reason IS NOT NULL
"""

LANDING_FILE_SUMMARY_SQL = _CLASSIFIED + """
, agg AS (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE blank) AS blank_lines,
         count(*) FILTER (WHERE NOT blank AND reason IS NULL) AS accepted,
         count(*) FILTER (WHERE NOT blank AND reason IS NOT NULL) AS rejected
  FROM c GROUP BY file_name
), arr AS (SELECT file_name, min(received_at) AS received_at FROM txn_landing GROUP BY file_name)
SELECT arr.file_name, arr.received_at AT TIME ZONE 'UTC' AS received_at,
       CAST(coalesce(data_lines, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(blank_lines, 0) AS BIGINT) AS blank_lines, CAST(coalesce(accepted, 0) AS BIGINT) AS accepted,
       CAST(coalesce(rejected, 0) AS BIGINT) AS rejected, array_to_string(hdr.h, ',') AS header_fields
FROM arr LEFT JOIN agg ON arr.file_name = agg.file_name LEFT JOIN hdr ON arr.file_name = hdr.file_name
"""

UPSERT_LANDING_INTO_TXNS_SQL = _CLASSIFIED + """
, cand AS (
  SELECT txn_id, employee_id, benefit_id, txn_date, amount, loaded_at AS updated_at, 'fact' AS source,
         0 AS is_landing, -1 AS line_id FROM benefit_txns
  UNION ALL
  SELECT CAST(v_txn AS BIGINT), CAST(nullif(v_emp, '') AS BIGINT), CAST(nullif(v_ben, '') AS BIGINT),
         CAST(nullif(v_day, '') AS DATE), CAST(nullif(v_amt, '') AS DECIMAL(18,2)), received_at, 'landing', 1, line_id
  FROM c WHERE NOT blank AND reason IS NULL
)
SELECT txn_id, employee_id, benefit_id, txn_date, amount, updated_at AT TIME ZONE 'UTC' AS updated_at, source
FROM cand
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC, is_landing DESC, line_id DESC) = 1
"""
