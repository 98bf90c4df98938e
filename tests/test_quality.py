"""Versioning, data-quality and enrichment jobs agree with their plain-SQL statements."""

import pytest

from spendlens import jobs
from spendlens.operators import quality, versions
from spendlens.plans import enrich, kpis
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    ("current_txns", versions.CURRENT_TXNS_SQL),
    ("restated_transactions", versions.RESTATED_TRANSACTIONS_SQL),
    ("monthly_department_spend_current", kpis.MONTHLY_DEPARTMENT_SPEND_CURRENT_SQL),
    ("monthly_spend_as_of", kpis.MONTHLY_SPEND_AS_OF_SQL),
    ("txn_quality_summary", quality.TXN_QUALITY_SUMMARY_SQL),
    ("late_arrivals_by_month", quality.LATE_ARRIVALS_BY_MONTH_SQL),
    ("orphan_transactions", quality.ORPHAN_TRANSACTIONS_SQL),
    ("duplicate_dimension_keys", quality.DUPLICATE_DIMENSION_KEYS_SQL),
    ("shared_dimension_names", quality.SHARED_DIMENSION_NAMES_SQL),
    ("table_profile", quality.TABLE_PROFILE_SQL),
    ("enriched_txns", enrich.ENRICHED_TXNS_SQL),
    ("enriched_txns_left", enrich.ENRICHED_TXNS_LEFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck_for(path), sql)


@pytest.mark.parametrize("name,sql", [
    ("txn_quality_summary", quality.TXN_QUALITY_SUMMARY_SQL),
    ("late_arrivals_by_month", quality.LATE_ARRIVALS_BY_MONTH_SQL),
    ("monthly_spend_as_of", kpis.MONTHLY_SPEND_AS_OF_SQL),
])
def test_time_rules_ignore_session_zone(spark, odd_dir, name, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_for(odd_dir), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
