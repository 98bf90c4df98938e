"""Joins give the same rows whether Spark broadcasts a dimension or shuffles both sides."""

import pytest

from spendlens.operators import quality
from spendlens.plans import enrich, ingest, kpis
from spendlens.sources.tables import load_tables


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def no_broadcast(spark):
    def switch():
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield switch
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_enrichment_paths_agree(spark, odd_dir, no_broadcast, how):
    t = load_tables(spark, odd_dir)
    base = _rows(enrich.enriched_txns(t.txns, t.employees, t.departments, t.benefits, how))
    no_broadcast()
    assert _rows(enrich.enriched_txns(t.txns, t.employees, t.departments, t.benefits, how)) == base


def test_kpi_paths_agree(spark, odd_dir, no_broadcast):
    t = load_tables(spark, odd_dir)
    base = _rows(kpis.top_spenders_by_benefit(t.txns, t.employees, t.benefits))
    no_broadcast()
    assert _rows(kpis.top_spenders_by_benefit(t.txns, t.employees, t.benefits)) == base


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_stream_past_employees(spark, small_dir, no_broadcast, capsys, how):
    t = load_tables(spark, small_dir)
    no_broadcast()
    enrich.enriched_txns(t.txns, t.employees, t.departments, t.benefits, how).explain()
    assert "ShuffledHashJoin [employee_id" in capsys.readouterr().out


def test_versions_are_counted_where_their_id_lies(spark, small_dir, capsys):
    t = load_tables(spark, small_dir)
    quality.txn_quality_summary(t.txns, t.employees, t.benefits).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan and "hashpartitioning(txn_id" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning(txn_id" in line and "ENSURE_REQUIREMENTS" in line]


def test_upsert_shuffles_candidates_once(spark, small_dir, capsys):
    rows = load_tables(spark, small_dir).txns.selectExpr(
        "txn_id", "employee_id", "benefit_id", "txn_date", "amount", "loaded_at AS updated_at", "'fact' AS source",
        "CAST(NULL AS BIGINT) AS line_id")
    ingest.newest(rows).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "REPARTITION_BY_NUM" in exchanges[0]
