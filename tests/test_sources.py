"""Raw delimited files and catalog tables feed the same jobs as the Parquet folders."""

import os
import tempfile

import pyarrow.parquet as pq

from spendlens.plans import kpis
from spendlens.sources.tables import SCHEMAS, load_catalog_tables, load_delimited_tables, load_tables


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_delimited_files_give_the_same_kpis(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="spendlens-raw-")
    for name in SCHEMAS:
        pdf = pq.read_table(os.path.join(small_dir, f"{name}.parquet")).to_pandas(integer_object_nulls=True)
        if "loaded_at" in pdf:
            pdf["loaded_at"] = pdf["loaded_at"].dt.strftime("%Y-%m-%d %H:%M:%S.%f")
        if "received_at" in pdf:
            pdf["received_at"] = pdf["received_at"].dt.strftime("%Y-%m-%d %H:%M:%S.%f")
        # Columns reversed, so the reader has to go by header name.
        pdf[list(reversed(pdf.columns))].to_csv(os.path.join(folder, f"{name}.csv"), sep=";", index=False,
                                                 lineterminator="\r\n")
    raw = load_delimited_tables(spark, folder)
    ref = load_tables(spark, small_dir)
    got = kpis.monthly_department_spend(raw.txns, raw.employees, raw.departments)
    want = kpis.monthly_department_spend(ref.txns, ref.employees, ref.departments)
    assert _rows(got) == _rows(want)
    got = kpis.top_spenders_by_benefit_local(raw.txns, raw.employees, raw.benefits)
    want = kpis.top_spenders_by_benefit_local(ref.txns, ref.employees, ref.benefits)
    assert _rows(got) == _rows(want)


def test_catalog_tables(spark, small_dir):
    ref = load_tables(spark, small_dir)
    names = {}
    for name, df in ref.by_name().items():
        view = f"cat_{name}"
        df.createOrReplaceTempView(view)
        names[name] = view
    cat = load_catalog_tables(spark, names)
    got = kpis.monthly_department_spend_local(cat.txns, cat.employees, cat.departments)
    want = kpis.monthly_department_spend_local(ref.txns, ref.employees, ref.departments)
    assert _rows(got) == _rows(want)
