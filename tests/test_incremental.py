"""Streaming jobs resume across restarts; the incremental refresh equals a full recompute."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlens.plans import ingest, kpis, refresh
from spendlens.sources.tables import load_tables
from spendlens.streaming import landing as stream_landing
from spendlens.streaming import monthly as stream_monthly


def _rows(df):
    return sorted(map(repr, df.collect()))


def _scratch(name):
    return tempfile.mkdtemp(prefix=f"spendlens-{name}-")


def test_landing_stream_resumes_without_loss_or_repeats(spark, small_dir):
    table = pq.read_table(os.path.join(small_dir, "txn_landing.parquet")).sort_by([("received_at", "ascending"),
                                                                                  ("line_no", "ascending")])
    files = sorted(set(table.column("file_name").to_pylist()),
                   key=lambda f: min(pc.filter(table, pc.equal(table["file_name"], f))["received_at"].to_pylist()))
    first = pc.filter(table, pc.equal(table["file_name"], files[0]))
    half = first.num_rows // 2
    # The first file's header and early lines arrive one run before its remaining lines.
    stages = [[first.slice(0, half)], [first.slice(half)]]
    stages += [[pc.filter(table, pc.equal(table["file_name"], f))] for f in files[1:]]
    run = _scratch("landing")
    source, out, ckpt = (os.path.join(run, p) for p in ("source", "out", "checkpoint"))
    os.makedirs(source)
    for i, parts in enumerate(stages):
        for j, part in enumerate(parts):
            pq.write_table(part, os.path.join(source, f"stage{i:03d}_{j}.parquet"))
        stream_landing.run_landing_ingest(spark, source, out, ckpt)
    stream_landing.run_landing_ingest(spark, source, out, ckpt)
    landing = load_tables(spark, small_dir).landing
    assert _rows(stream_landing.accepted_table(spark, out)) == _rows(ingest.ingest_landing(landing))
    assert _rows(stream_landing.quarantine_table(spark, out)) == _rows(ingest.landing_quarantine(landing))


def _txn_stages(folder, n):
    table = pq.read_table(os.path.join(folder, "benefit_txns.parquet")).sort_by([("loaded_at", "ascending")])
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def test_monthly_stream_counts_late_rows_once(spark, small_dir):
    t = load_tables(spark, small_dir)
    run = _scratch("monthly")
    source, out, ckpt = (os.path.join(run, p) for p in ("source", "out", "checkpoint"))
    os.makedirs(source)
    for i, part in enumerate(_txn_stages(small_dir, 3)):
        pq.write_table(part, os.path.join(source, f"txns{i:03d}.parquet"))
        stream_monthly.run_monthly_spend(spark, source, t.employees, t.departments, out, ckpt)
    stream_monthly.run_monthly_spend(spark, source, t.employees, t.departments, out, ckpt)
    want = kpis.monthly_department_spend(t.txns, t.employees, t.departments).drop("share_pct")
    assert _rows(stream_monthly.monthly_table(spark, out).select(*want.columns)) == _rows(want)


@pytest.mark.parametrize("runs", [1, 3])
def test_refresh_matches_full_recompute(spark, small_dir, runs):
    t = load_tables(spark, small_dir)
    store = _scratch("refresh")
    cuts = [r[0] for r in t.txns.select(F.col("loaded_at")).distinct().orderBy("loaded_at").collect()]
    for k in range(1, runs + 1):
        cut = cuts[len(cuts) * k // runs - 1]
        snapshot = t.txns.where(F.col("loaded_at") <= F.lit(cut))
        stored = refresh.refresh_monthly(spark, snapshot, t.employees, t.departments, store)
        want = kpis.monthly_department_spend(snapshot, t.employees, t.departments)
        assert _rows(stored.select(*want.columns)) == _rows(want)
    before = _rows(refresh.stored_table(spark, store))
    again = refresh.refresh_monthly(spark, t.txns, t.employees, t.departments, store)
    assert _rows(again) == before


def _partition_files(store):
    root = os.path.join(store, "monthly")
    out = {}
    for part in os.listdir(root):
        path = os.path.join(root, part)
        if os.path.isdir(path):
            out[part] = sorted((f, os.path.getmtime(os.path.join(path, f))) for f in os.listdir(path))
    return out


def test_refresh_rewrites_only_touched_months(spark, small_dir):
    t = load_tables(spark, small_dir)
    store = _scratch("refresh-touch")
    cuts = [r[0] for r in t.txns.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    cut = cuts[int(len(cuts) * 0.9)]
    refresh.refresh_monthly(spark, t.txns.where(F.col("loaded_at") <= F.lit(cut)), t.employees, t.departments,
                            store)
    before = _partition_files(store)
    new = t.txns.where(F.col("loaded_at") > F.lit(cut))
    touched = {f"month={r[0]}" if r[0] is not None else "month=__HIVE_DEFAULT_PARTITION__"
               for r in new.select(F.trunc("txn_date", "month")).distinct().collect()}
    refresh.refresh_monthly(spark, t.txns, t.employees, t.departments, store)
    after = _partition_files(store)
    untouched = set(before) - touched
    assert untouched, "the second run should leave some months alone"
    assert all(before[p] == after[p] for p in untouched)


def test_refresh_interrupted_before_the_mark_can_be_rerun(spark, small_dir, monkeypatch):
    t = load_tables(spark, small_dir)
    store = _scratch("refresh-fail")
    cuts = [r[0] for r in t.txns.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    first = t.txns.where(F.col("loaded_at") <= F.lit(cuts[len(cuts) // 2]))
    refresh.refresh_monthly(spark, first, t.employees, t.departments, store)

    def crash(*args, **kwargs):
        raise RuntimeError("interrupted for the test")

    real = refresh._write_mark
    monkeypatch.setattr(refresh, "_write_mark", crash)
    with pytest.raises(RuntimeError):
        refresh.refresh_monthly(spark, t.txns, t.employees, t.departments, store)
    monkeypatch.setattr(refresh, "_write_mark", real)
    stored = refresh.refresh_monthly(spark, t.txns, t.employees, t.departments, store)
    want = kpis.monthly_department_spend(t.txns, t.employees, t.departments)
    assert _rows(stored.select(*want.columns)) == _rows(want)


def test_landing_stream_replays_a_failed_batch_once(spark, small_dir, monkeypatch):
    from spendlens.sources import landing as L
    table = pq.read_table(os.path.join(small_dir, "txn_landing.parquet"))
    files = sorted(set(table.column("file_name").to_pylist()))
    run = _scratch("landing-fail")
    source, out, ckpt = (os.path.join(run, p) for p in ("source", "out", "checkpoint"))
    os.makedirs(source)
    pq.write_table(pc.filter(table, pc.equal(table["file_name"], files[0])), os.path.join(source, "a.parquet"))
    stream_landing.run_landing_ingest(spark, source, out, ckpt)
    for i, f in enumerate(files[1:]):
        pq.write_table(pc.filter(table, pc.equal(table["file_name"], f)), os.path.join(source, f"b{i}.parquet"))
    real = L.rejected_lines

    def crash(*args, **kwargs):
        raise RuntimeError("interrupted for the test")

    monkeypatch.setattr(L, "rejected_lines", crash)
    with pytest.raises(Exception):
        stream_landing.run_landing_ingest(spark, source, out, ckpt)
    monkeypatch.setattr(L, "rejected_lines", real)
    stream_landing.run_landing_ingest(spark, source, out, ckpt)
    landing = load_tables(spark, small_dir).landing
    assert _rows(stream_landing.accepted_table(spark, out)) == _rows(ingest.ingest_landing(landing))
    assert _rows(stream_landing.quarantine_table(spark, out)) == _rows(ingest.landing_quarantine(landing))


def test_monthly_stream_spreads_every_employee(spark, small_dir):
    """Without broadcast joins, the rows of the busiest employee reach several tasks and all count once."""
    t = load_tables(spark, small_dir)
    busiest = t.txns.where("employee_id IS NOT NULL").groupBy("employee_id").count().orderBy(F.desc("count")).first()[0]
    salted = t.txns.where(F.col("employee_id") == busiest).select(
        F.pmod(F.xxhash64("txn_id"), F.lit(stream_monthly.SALTS)).alias("part")).groupBy("part").count().collect()
    assert len(salted) == stream_monthly.SALTS
    run = _scratch("monthly-salted")
    source, out, ckpt = (os.path.join(run, p) for p in ("source", "out", "checkpoint"))
    os.makedirs(source)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for i, part in enumerate(_txn_stages(small_dir, 2)):
            pq.write_table(part, os.path.join(source, f"txns{i:03d}.parquet"))
            stream_monthly.run_monthly_spend(spark, source, t.employees, t.departments, out, ckpt)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = kpis.monthly_department_spend(t.txns, t.employees, t.departments).drop("share_pct")
    assert _rows(stream_monthly.monthly_table(spark, out).select(*want.columns)) == _rows(want)


def test_landing_stream_reads_only_its_own_headers(spark, small_dir, monkeypatch):
    table = pq.read_table(os.path.join(small_dir, "txn_landing.parquet"))
    files = sorted(set(table.column("file_name").to_pylist()))[:4]
    run = _scratch("landing-headers")
    source, out, ckpt = (os.path.join(run, p) for p in ("source", "out", "checkpoint"))
    os.makedirs(source)
    own, seen = stream_landing._own_headers, []

    def counted(batch, root):
        headers = own(batch, root)
        seen.append(headers.select("file_name").distinct().count())
        return headers

    monkeypatch.setattr(stream_landing, "_own_headers", counted)
    for i, name in enumerate(files):
        pq.write_table(pc.filter(table, pc.equal(table["file_name"], name)), os.path.join(source, f"{i}.parquet"))
        stream_landing.run_landing_ingest(spark, source, out, ckpt)
    assert seen == [1] * len(files)
