"""The daily run: take in inbound spend files, merge them and renew the KPIs.

Everything a run produces is published together: the quarantine, the merged
transactions and the KPIs computed from them.  The next run goes on from the
published transactions, so inbound files may be taken away once a run is complete,
and taking in the same files again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.money import round_money, to_double
from spendlens.operators.windows import moving_average_rounded, share_within
from spendlens.plans import ingest, kpis
from spendlens.plans import panel as P
from spendlens.sources import landing as L
from spendlens.sources.published import Publication, published_table


def monthly_kpis(txns: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Monthly spend per department with its share of the month and its moving average (warehouse rules).

    Columns: month, department_name, total_spend, share_pct, moving_avg_3m.
    """
    totals = P.department_month_totals(txns, employees, departments).withColumn("total_spend", round_money("total"))
    shared = share_within(totals, ["month"], "total_spend", "share_pct")
    both = moving_average_rounded(shared, ["department_name"], "month", "total_spend", "moving_avg_3m")
    return both.select("month", "department_name", to_double("total_spend").alias("total_spend"), "share_pct",
                       to_double("moving_avg_3m").alias("moving_avg_3m"))


def daily_spend_refresh(spark: SparkSession, txns: DataFrame, landing: DataFrame, employees: DataFrame,
                        departments: DataFrame, benefits: DataFrame, store: str) -> DataFrame:
    """Merge inbound lines into the transactions and publish the renewed tables in ``store``.

    Tables: ``quarantine`` (rejected lines of this run with their reasons), ``transactions``
    (the newest version of each), ``monthly_kpis`` and ``top_spenders_by_benefit``.
    Returns the published ``monthly_kpis``.  A run that fails leaves the previous tables in place.
    """
    before = published_table(spark, store, "transactions")
    run = Publication(spark, store)
    classified = L.classify_lines(landing)
    run.write("quarantine", L.rejected_lines(classified))
    candidates = ingest.merge_candidates(txns, L.accepted_rows(classified))
    if before is not None:
        candidates = candidates.unionByName(before)
    merged = run.write("transactions", ingest.newest(candidates))
    monthly = run.write("monthly_kpis", monthly_kpis(merged, employees, departments))
    run.write("top_spenders_by_benefit", kpis.top_spenders_by_benefit(merged, employees, benefits))
    run.publish()
    return monthly


DAILY_SPEND_REFRESH_SQL = f"""
WITH merged AS ({ingest.UPSERT_LANDING_INTO_TXNS_SQL}),
monthly AS ({kpis.MONTHLY_DEPARTMENT_SPEND_SQL.replace("FROM benefit_txns", "FROM merged")}),
moving AS ({kpis.DEPARTMENT_MOVING_AVERAGE_SQL.replace("FROM benefit_txns", "FROM merged")})
SELECT m.month, m.department_name, m.total_spend, m.share_pct, a.moving_avg_3m
FROM monthly m JOIN moving a ON m.month IS NOT DISTINCT FROM a.month
  AND m.department_name IS NOT DISTINCT FROM a.department_name
"""
