"""Properties: exact rounding, no future leakage, partitioning independence, shares near 100."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.money import exact_percent
from spendlens.plans import features, kpis
from spendlens.plans import panel as P
from spendlens.sources.tables import load_tables
from tests.fixtures import series_tables


def _half_up(x: Fraction, places: int) -> Fraction:
    scaled = abs(x) * 10 ** places
    q = int(scaled + Fraction(1, 2))
    return (q if x >= 0 else -q) / Fraction(10 ** places)


def test_exact_percent_matches_rational_arithmetic(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10 ** 9, 10 ** 9), rng.randint(-10 ** 9, 10 ** 9)) for _ in range(3000)]
    # Exact ties at the half-cent and tiny denominators.
    pairs += [(1, 8), (-1, 8), (3, 8), (1, 200000), (5, 1), (0, 7), (1, 3), (2, 3), (7, 0)]
    schema = T.StructType([T.StructField("a", T.DecimalType(18, 2)), T.StructField("b", T.DecimalType(18, 2))])
    df = spark.createDataFrame([(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs], schema)
    got = [r[0] for r in df.select(exact_percent("a", "b")).collect()]
    for (a, b), g in zip(pairs, got):
        if b == 0:
            assert g is None
        else:
            assert g == float(_half_up(Fraction(100 * a, b), 2)), (a, b, g)


def test_later_spend_changes_no_earlier_feature(spark):
    txns, emp, dept = series_tables(spark)
    before = features.forecast_features(P.local_panel(txns, emp, dept))
    bumped = txns.withColumn("amount", F.when(F.month("txn_date") == 7, F.col("amount") * 3).otherwise(F.col("amount"))
                             .cast("decimal(18,2)"))
    after = features.forecast_features(P.local_panel(bumped, emp, dept))
    june = dt.date(2024, 6, 1)
    cols = [c for c in before.columns if c != "label"]
    a = {(r["department_name"], r["month"]): r for r in before.collect()}
    b = {(r["department_name"], r["month"]): r for r in after.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert [a[k][c] for c in cols] == [b[k][c] for c in cols]
        if k[1] != june:
            assert a[k]["label"] == b[k]["label"]
        else:
            assert b[k]["label"] == 3 * a[k]["label"]


@pytest.mark.parametrize("name", ["monthly_department_spend", "monthly_department_spend_local",
                                  "department_moving_average"])
def test_partitioning_changes_no_kpi(spark, odd_dir, name):
    t = load_tables(spark, odd_dir)
    fn = getattr(kpis, name)
    base = sorted(map(repr, fn(t.txns, t.employees, t.departments).collect()))
    shuffled = t.txns.repartition(7, "txn_id")
    assert sorted(map(repr, fn(shuffled, t.employees, t.departments).collect())) == base


def test_month_shares_add_to_about_100(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    monthly = kpis.monthly_department_spend(t.txns, t.employees, t.departments)
    sums = monthly.where(F.col("share_pct").isNotNull()).groupBy("month").agg(
        F.sum("share_pct").alias("s"), F.count(F.lit(1)).alias("n"), F.min("total_spend").alias("lo")).collect()
    for r in sums:
        if r["lo"] >= 0:
            assert abs(r["s"] - 100.0) <= 0.005 * r["n"] + 1e-9, r
