"""The five input tables and how to load them from a folder of Parquet files.

Each table is one Parquet file (or folder) named after the table inside a
source folder.  Loading is lazy: nothing is read until a job runs, and each
job selects only the columns it needs, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendlens.session import work_dir
from spendlens.sources.files import read_delimited

TXNS = "benefit_txns"
EMPLOYEES = "employees"
DEPARTMENTS = "departments"
BENEFITS = "benefits"
LANDING = "txn_landing"

MONEY = T.DecimalType(18, 2)

# Declared schemas; used to type CSV inputs and streaming sources.
TXN_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("benefit_id", T.LongType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("memo", T.StringType()),
])

EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("salary", MONEY),
])

DEPARTMENT_SCHEMA = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("manager", T.StringType()),
])

BENEFIT_SCHEMA = T.StructType([
    T.StructField("benefit_id", T.LongType()),
    T.StructField("benefit_name", T.StringType()),
    T.StructField("kind", T.StringType()),
])

LANDING_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    TXNS: TXN_SCHEMA,
    EMPLOYEES: EMPLOYEE_SCHEMA,
    DEPARTMENTS: DEPARTMENT_SCHEMA,
    BENEFITS: BENEFIT_SCHEMA,
    LANDING: LANDING_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from a folder of Parquet files with its declared schema.

    Declaring the schema avoids a footer-reading job per table at load time;
    columns are matched by name, so the files may hold them in any order.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class SpendTables:
    """The input tables of one source folder, each opened on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self._spark, self.folder, name)
        return self._cache[name]

    @property
    def txns(self) -> DataFrame:
        return self.table(TXNS)

    @property
    def employees(self) -> DataFrame:
        return self.table(EMPLOYEES)

    @property
    def departments(self) -> DataFrame:
        return self.table(DEPARTMENTS)

    @property
    def benefits(self) -> DataFrame:
        return self.table(BENEFITS)

    @property
    def landing(self) -> DataFrame:
        return self.table(LANDING)

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in SCHEMAS}


def load_tables(spark: SparkSession, folder: str) -> SpendTables:
    """The five input tables of ``folder``; nothing is read until a job runs."""
    return SpendTables(spark, folder)


class CatalogTables(SpendTables):
    """The input tables as catalog tables (``spark.table``), e.g. ``{"benefit_txns": "hr.txns"}``."""

    def __init__(self, spark: SparkSession, names: dict[str, str]):
        super().__init__(spark, "")
        self._names = {name: names.get(name, name) for name in SCHEMAS}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._spark.table(self._names[name])
        return self._cache[name]


class DelimitedTables(SpendTables):
    """The input tables as raw delimited text: ``<folder>/<name>.csv``, each a file or a folder of files.

    Columns are picked by the names in each file's header.  The text of a table is
    parsed once: its typed rows are kept as Parquet in the shared folder.
    """

    def __init__(self, spark: SparkSession, folder: str, sep: str = ";"):
        super().__init__(spark, folder)
        self.sep = sep

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            columns = {f.name: f.dataType for f in SCHEMAS[name].fields}
            typed = work_dir(self._spark, f"typed-{name}")
            read_delimited(self._spark, os.path.join(self.folder, f"{name}.csv"), columns, self.sep).write.parquet(typed)
            self._cache[name] = self._spark.read.schema(SCHEMAS[name]).parquet(typed)
        return self._cache[name]


def load_catalog_tables(spark: SparkSession, names: dict[str, str] | None = None) -> SpendTables:
    """The five input tables from the session catalog, optionally under other table names."""
    return CatalogTables(spark, names or {})


def load_delimited_tables(spark: SparkSession, folder: str, sep: str = ";") -> SpendTables:
    """The five input tables from semicolon-separated text files in ``folder``."""
    return DelimitedTables(spark, folder, sep)
