"""Path checks through Hadoop's FileSystem API, so they work on any cluster storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``."""
    fs, hpath = _status(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    fs, hpath = _status(spark, path)
    fs.create(hpath, False).close()
