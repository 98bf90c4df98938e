"""CSV exports, typed CSV reloads and parameterised SQL files.

CSV files are UTF-8, comma-separated, with a header.  Quotes are doubled
(RFC 4180) and edge spaces are kept, so text survives a round trip exactly;
an empty unquoted field is NULL and a quoted empty field is the empty
string.
"""

from __future__ import annotations

import csv
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.dates import parse_date

# Read-side marker for a quoted empty field, so it stays distinct from an unquoted (NULL) one.
_EMPTY_MARK = "\u0000empty\u0000"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Overwrite ``path`` with ``df`` as headed CSV; return the number of rows written.

    The row count is observed during the write itself, so the data is not
    scanned twice.  ``single_file`` coalesces to one part file, for small
    report tables only.
    """
    obs = Observation("write_csv")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        observed = observed.coalesce(1)
    writer = observed.write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        if k == "emptyValue":
            continue
        writer = writer.option(k, v)
    writer.option("emptyValue", '""').csv(path)
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV export with a declared schema.

    The header must name the schema's columns in order (checked by Spark), so
    a file with other columns fails instead of being read by position.  A
    missing path raises :class:`FileNotFoundError` naming it.
    """
    reader = spark.read.schema(schema).option("enforceSchema", "false").option("multiLine", "true")
    for k, v in CSV_OPTIONS.items():
        if k == "emptyValue":
            continue
        reader = reader.option(k, v)
    try:
        raw = reader.option("emptyValue", _EMPTY_MARK).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"CSV input not found: {path}") from exc
        raise
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


@dataclass(frozen=True)
class FileLayout:
    """How a delimited text file is written: its header line, its line ends, and quoted fields that span lines."""

    header: str
    line_end: str
    spans_lines: bool


def file_layouts(spark: SparkSession, path: str) -> dict[FileLayout, list[str]]:
    """The files at ``path`` grouped by layout, found in one pass over their lines.

    An odd number of quotes in a line means that a quoted field goes on in the next.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.monotonically_increasing_id().alias("line"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    files = lines.groupBy("file").agg(F.min_by("value", F.struct("block", "line")).alias("header"),
                                      F.max(quotes % 2 == 1).alias("spans_lines"))
    layouts: dict[FileLayout, list[str]] = {}
    for row in files.orderBy("file").toLocalIterator():
        header = row["header"].removeprefix("\ufeff")
        layout = FileLayout(header.removesuffix("\r"), "\r\n" if header.endswith("\r") else "\n", row["spans_lines"])
        layouts.setdefault(layout, []).append(row["file"])
    return layouts


def read_delimited(spark: SparkSession, path: str, columns: dict[str, T.DataType], sep: str = ";") -> DataFrame:
    """Read raw delimited text files by header *name* and type their columns.

    ``path`` is a file or a folder of files.  Each file's own header decides where
    its columns are; files of one layout are read together, and only those with
    quoted line breaks are read whole, the others in splits.  An empty field is NULL,
    other text is kept exactly, and a value that is not of its column's type (a date
    that does not exist) becomes NULL instead of failing the job.
    """
    try:
        layouts = file_layouts(spark, path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"input not found: {path}") from exc
    if not layouts:
        raise FileNotFoundError(f"no file with a header at {path}")

    def typed(name: str, dtype: T.DataType):
        if isinstance(dtype, T.StringType):
            return F.col(name)
        text = F.trim(name)
        return (parse_date(text) if isinstance(dtype, T.DateType) else text.try_cast(dtype)).alias(name)

    tables = []
    for layout, files in layouts.items():
        names = [n.strip() for n in next(csv.reader([layout.header], delimiter=sep))]
        missing = [c for c in columns if names.count(c) != 1]
        if missing:
            raise ValueError(f"{files[0]}: the header does not name these columns once: {missing}")
        fields = T.StructType([T.StructField(n if n in columns else f"_other_{i}", T.StringType()) for i, n in enumerate(names)])
        raw = spark.read.schema(fields).option("header", "true").option("sep", sep).option("encoding", "UTF-8").option(
            "escape", '"').option("lineSep", layout.line_end).option("multiLine", layout.spans_lines).option(
            "maxCharsPerColumn", "-1").csv(files)
        tables.append(raw.select(*[typed(c, t) for c, t in columns.items()]))
    return reduce(DataFrame.unionByName, tables)


def run_sql_file(spark: SparkSession, path: str, **params) -> DataFrame:
    """Run the SQL statement in ``path`` with named parameters bound, never spliced into the text.

    Table names are bound with ``IDENTIFIER(:name)`` in the statement; values
    (dates, numbers) as ``:name`` literals.  A missing file raises
    :class:`FileNotFoundError` naming it.
    """
    if not os.path.isfile(path):
        raise FileNotFoundError(f"SQL file not found: {path}")
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    return spark.sql(text, args=params)
