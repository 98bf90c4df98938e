"""Continuous ingest of inbound file lines.

Each micro-batch stores the header lines it brings in a folder for each file,
then classifies its data lines with the same rules as the batch parser, reading
only the headers of its own files: what a batch costs does not grow with the files
seen before.  A file's header must arrive in the same batch as its data lines or
earlier.  Accepted rows and rejected lines are written to ``batch_id=<n>`` folders;
a batch that is replayed after a failure overwrites them, so every line lands
exactly once, and a header stored twice counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.sources import landing as L
from spendlens.sources.paths import is_dir
from spendlens.sources.tables import LANDING_SCHEMA
from spendlens.streaming.sources import stream_table


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def _stored(spark: SparkSession, root: str, schema) -> DataFrame:
    """Everything written below ``root`` so far; empty when nothing was written yet."""
    if not is_dir(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).drop("batch_id")


def _store_headers(batch: DataFrame, root: str) -> None:
    headers = batch.where(F.col("line_no") == 1).withColumn("file", F.sha2("file_name", 256))
    headers.write.mode("append").partitionBy("file").parquet(root)


def _own_headers(batch: DataFrame, root: str) -> DataFrame:
    """The stored header lines of the batch's files."""
    spark = batch.sparkSession
    files = batch.select(F.sha2("file_name", 256)).distinct().toLocalIterator()
    folders = [path for path in (f"{root}/file={row[0]}" for row in files) if is_dir(spark, path)]
    return spark.read.schema(LANDING_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], LANDING_SCHEMA)


def run_landing_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Process every line available at ``source`` now, then stop (call again to resume).

    Writes ``accepted/``, ``quarantine/`` and ``headers/`` below ``out_dir``.
    """
    headers_root = os.path.join(out_dir, "headers")
    accepted_root = os.path.join(out_dir, "accepted")
    quarantine_root = os.path.join(out_dir, "quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*LANDING_SCHEMA.fieldNames())
        _store_headers(batch, headers_root)
        lines = batch.where(F.col("line_no") > 1)
        classified = L.classify_lines(lines.unionByName(_own_headers(lines, headers_root)))
        L.accepted_rows(classified).write.mode("overwrite").parquet(_batch_dir(accepted_root, batch_id))
        L.rejected_lines(classified).write.mode("overwrite").parquet(_batch_dir(quarantine_root, batch_id))

    query = (stream_table(spark, source, LANDING_SCHEMA, max_files_per_trigger)
             .writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def accepted_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows accepted so far (typed transactions)."""
    return _stored(spark, os.path.join(out_dir, "accepted"), ACCEPTED_SCHEMA).select(*L.ACCEPTED_COLUMNS)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All lines rejected so far, with reasons."""
    return _stored(spark, os.path.join(out_dir, "quarantine"), QUARANTINE_SCHEMA).select(*L.QUARANTINE_COLUMNS)


ACCEPTED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("txn_id", T.LongType()),
    T.StructField("employee_id", T.LongType()), T.StructField("benefit_id", T.LongType()),
    T.StructField("txn_date", T.DateType()), T.StructField("amount", T.DecimalType(18, 2))])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType())])
