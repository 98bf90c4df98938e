"""Approximate queries stay within their stated error bounds (checked against exact answers)."""

import math

from pyspark.sql import functions as F

from spendlens import jobs
from tests.conftest import duck_for


def test_spender_estimates_within_five_percent(spark, odd_dir):
    exact = duck_for(odd_dir).execute("""
        SELECT CAST(date_trunc('month', t.txn_date) AS DATE) AS month, d.department_name,
               count(DISTINCT t.employee_id) AS n
        FROM benefit_txns t JOIN employees e ON t.employee_id = e.employee_id
        JOIN departments d ON e.department_id = d.department_id GROUP BY 1, 2""").fetchall()
    want = {(m, name): n for m, name, n in exact}
    got = {(r["month"], r["department_name"]): r["est_spenders"]
           for r in jobs.approx_monthly_spenders(spark, odd_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_amount_quantiles_within_rank_error(spark, odd_dir):
    con = duck_for(odd_dir)
    amounts = {}
    for name, amount in con.execute("""
            SELECT b.benefit_name, CAST(t.amount AS DOUBLE) FROM benefit_txns t
            JOIN benefits b ON t.benefit_id = b.benefit_id WHERE t.amount IS NOT NULL""").fetchall():
        amounts.setdefault(name, []).append(amount)
    rows = jobs.approx_amount_quantiles_by_benefit(spark, odd_dir).collect()
    assert {r["benefit_name"] for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r["benefit_name"]])
        n = len(values)
        assert r["amounts"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            lo = sum(v < got for v in values) + 1
            hi = sum(v <= got for v in values)
            assert lo <= hi and (lo - 0.01 * n <= target <= hi + 0.01 * n), (r["benefit_name"], q)


def test_quantile_inputs_skip_null_amounts(spark, odd_dir):
    out = jobs.approx_amount_quantiles_by_benefit(spark, odd_dir)
    assert out.where(F.col("p50").isNull() | F.col("p90").isNull()).count() == 0
