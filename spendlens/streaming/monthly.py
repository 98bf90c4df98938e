"""Live monthly spend per department while transactions stream in.

The transaction stream is joined to the static employee and department
dimensions and aggregated by (month, department_name) with no watermark:
a row loaded long after its date still updates the month it belongs to.
The aggregate state is bounded by months x departments and lives in the
checkpoint, so a restart neither loses nor double counts rows.  Each
micro-batch publishes the complete current result as a run of its own, so
readers always find a whole table and a replayed batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import month_start
from spendlens.functions.money import round_money, to_double
from spendlens.plans import panel as P
from spendlens.sources.published import Publication, published_table
from spendlens.sources.tables import TXN_SCHEMA
from spendlens.streaming.sources import stream_table

# Parts into which every employee's transactions are dealt before the join.
SALTS = 16


def live_monthly_totals(stream: DataFrame, employees: DataFrame, departments: DataFrame, salts: int = SALTS) -> DataFrame:
    """Streaming aggregate (month, department_name, total) with inner-join semantics.

    Adaptive execution, which splits skewed partitions, is off in streams.  So every employee's
    rows are dealt over ``salts`` parts by transaction id, and the dimension holds a copy for each
    part: whoever has many transactions, now or later, spreads over as many tasks.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    ed = P.employee_departments(employees, departments).select("employee_id", "department_name", parts.alias("part"))
    rows = stream.where(F.col("employee_id").isNotNull()).select(
        "employee_id", F.pmod(F.xxhash64("txn_id"), F.lit(salts)).cast("int").alias("part"),
        month_start("txn_date").alias("month"), "amount")
    return rows.join(ed, ["employee_id", "part"]).groupBy("month", "department_name").agg(F.sum("amount").alias("total"))


def run_monthly_spend(spark: SparkSession, source: str, employees: DataFrame, departments: DataFrame,
                      out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Consume every transaction file available at ``source`` now, then stop (call again to resume).

    The current table is published as ``monthly`` in the store ``out_dir``.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        run = Publication(batch.sparkSession, out_dir)
        run.write("monthly", batch.select("month", "department_name", to_double(round_money("total")).alias("total_spend")))
        run.publish()

    stream = stream_table(spark, source, TXN_SCHEMA, max_files_per_trigger)
    query = (live_monthly_totals(stream, employees, departments)
             .writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def monthly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published table (month, department_name, total_spend)."""
    table = published_table(spark, out_dir, "monthly")
    if table is None:
        raise FileNotFoundError(f"no monthly table has been published in {out_dir}")
    return table
