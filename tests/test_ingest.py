"""Inbound-file parsing and the upsert agree with their plain-SQL statements."""

import pytest

from spendlens import jobs
from spendlens.plans import ingest
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    ("ingest_landing_files", ingest.INGEST_LANDING_FILES_SQL),
    ("landing_quarantine", ingest.LANDING_QUARANTINE_SQL),
    ("landing_file_summary", ingest.LANDING_FILE_SUMMARY_SQL),
    ("upsert_landing_into_txns", ingest.UPSERT_LANDING_INTO_TXNS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck_for(path), sql)


def test_upsert_keeps_every_txn_and_is_idempotent(spark, odd_dir):
    from pyspark.sql import functions as F

    from spendlens.sources.tables import load_tables
    t = load_tables(spark, odd_dir)
    accepted = ingest.ingest_landing(t.landing)
    merged = ingest.upsert(t.txns, accepted)
    ids = t.txns.select("txn_id").union(accepted.select("txn_id")).distinct()
    assert merged.count() == ids.count() == merged.select("txn_id").distinct().count()
    again = ingest.upsert(merged, accepted)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merged.collect()))
    assert merged.where(F.col("source") == "landing").count() > 0


def test_ingest_job_writes_typed_and_quarantine_tables(spark, odd_dir):
    import os
    import tempfile

    from spendlens.sources.tables import load_tables
    landing = load_tables(spark, odd_dir).landing
    out = tempfile.mkdtemp(prefix="spendlens-ingest-")
    accepted = ingest.ingest_landing_files(spark, landing, out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    data_lines = landing.where("line_no > 1").count()
    blank = landing.where("line_no > 1 AND trim(regexp_replace(line, '\\r$', '')) = ''").count()
    assert accepted.count() + quarantine.count() + blank == data_lines
    assert accepted.schema["amount"].dataType.simpleString() == "decimal(18,2)"
