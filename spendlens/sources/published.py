"""Tables that are published together.

A run writes its tables below ``<store>/runs/<number>`` and then an empty marker
file, which a file system creates whole or not at all.  Readers take the newest run
with a marker: they see all tables of one run, and a run that failed midway changes
nothing for them.  Earlier runs stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.paths import child_names, create_file, exists, is_dir

MARKER = "_published"


def _runs(spark: SparkSession, store: str) -> list[str]:
    root = f"{store}/runs"
    return sorted(child_names(spark, root)) if is_dir(spark, root) else []


def published_run(spark: SparkSession, store: str) -> str | None:
    """The folder of the newest complete run, or None before the first."""
    for run in reversed(_runs(spark, store)):
        if exists(spark, f"{store}/runs/{run}/{MARKER}"):
            return f"{store}/runs/{run}"
    return None


def published_table(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """A table of the newest complete run, or None if it has none of this name."""
    run = published_run(spark, store)
    return spark.read.parquet(f"{run}/{name}") if run and is_dir(spark, f"{run}/{name}") else None


class Publication:
    """One run's tables; nothing is visible to readers before ``publish``."""

    def __init__(self, spark: SparkSession, store: str):
        runs = _runs(spark, store)
        self.spark, self.folder = spark, f"{store}/runs/{int(runs[-1]) + 1 if runs else 0:012d}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return it as stored; fails if another run has taken the same number."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def publish(self) -> None:
        create_file(self.spark, f"{self.folder}/{MARKER}")
