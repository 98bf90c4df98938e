"""File-stream sources over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendlens.sources.paths import is_file


def stream_table(spark: SparkSession, location: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving at ``location``.

    ``location`` is a folder that receives new Parquet files, or one Parquet
    file (then its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, location):
        folder, name = location.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)
