"""Parsing inbound semicolon spend files that arrive as raw lines.

Each line of ``txn_landing`` carries its file name and line number; line 1
of a file is its header, which names the five fields in the file's own
order.  Parsing is a set of column expressions: the header of every file is
reduced to five field positions (one small row per file), joined back to
the file's data lines, and every data line is validated with regular
expressions and ``try_`` casts.  No file is ever gathered into one task.

Rules
-----
* Drop one trailing carriage return; on line 1 also a leading byte-order mark.
* Split on ``;`` and trim spaces from each field.
* A data line that is empty after trimming is blank and skipped.
* A data line is accepted when its file's header names the five fields once
  each, it has exactly five fields, ``txn_id`` is a base-10 64-bit integer,
  ``employee_id`` / ``benefit_id`` are empty or such integers, ``txn_date``
  is empty or a real ``yyyy-MM-dd`` date and ``amount`` is empty or an
  optional minus, up to 16 digits, and optionally a dot with one or two
  digits.  Empty fields are NULL.
* A rejected line gets the first failing reason, in this order:
  ``bad_header``, ``field_count``, ``bad_txn_id``, ``bad_employee_id``,
  ``bad_benefit_id``, ``bad_date``, ``bad_amount``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import parse_date
from spendlens.operators.joins import join_dimension

# The field names a header must contain, each exactly once.
FIELDS = ["txn_id", "employee_id", "benefit_id", "txn_date", "amount"]
BOM = "\ufeff"

INTEGER_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z"

ACCEPTED_COLUMNS = ["line_id", "file_name", "received_at", "txn_id", "employee_id", "benefit_id",
                    "txn_date", "amount"]
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "reason", "line"]


def clean_text(line: Column, is_header: Column) -> Column:
    """Line text without one trailing carriage return, and without a leading BOM on a header."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(is_header, F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """The ``;``-separated fields of a line, each trimmed of spaces."""
    return F.transform(F.split(text, ";", -1), lambda f: F.trim(f))


def file_headers(landing: DataFrame) -> DataFrame:
    """One row per file: header field list, validity and the position of each field.

    Columns: file_name, header_fields (comma-joined), header_ok, pos_<field> for each field.
    """
    header = landing.where(F.col("line_no") == 1).select(
        "file_name", "line_id", split_fields(clean_text(F.col("line"), F.lit(True))).alias("fields"))
    one = header.groupBy("file_name").agg(F.min_by("fields", "line_id").alias("fields"))
    expected = F.array(*[F.lit(f) for f in sorted(FIELDS)])
    ok = (F.size("fields") == len(FIELDS)) & (F.array_sort("fields") == expected)
    return one.select(
        "file_name", F.array_join("fields", ",").alias("header_fields"), ok.alias("header_ok"),
        *[F.array_position("fields", f).cast("int").alias(f"pos_{f}") for f in FIELDS])


def _optional_integer(v: Column) -> Column:
    return (v == "") | (v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull())


def _value_or_null(v: Column, typed: Column) -> Column:
    return F.when(v == "", F.lit(None)).otherwise(typed)


def classify_lines(landing: DataFrame) -> DataFrame:
    """Every data line (line_no > 1) with its blank flag, rejection reason and typed values.

    Columns: line_id, file_name, received_at, line_no, line, blank, reason,
    txn_id, employee_id, benefit_id, txn_date, amount.  ``reason`` is NULL for
    accepted lines and blank lines.

    The per-file header table is an aggregate of the lines themselves, so
    its size is measured at run time: adaptive execution broadcasts it when
    it is small (one row per file) and otherwise keeps the shuffle join,
    splitting any file that holds a large share of all lines.
    """
    headers = file_headers(landing)
    lines = landing.where(F.col("line_no") > 1)
    data = lines.select(
        "line_id", "file_name", "received_at", "line_no", "line",
        clean_text(F.col("line"), F.lit(False)).alias("_text"))
    data = data.withColumn("blank", F.trim("_text") == "").withColumn("_f", split_fields(F.col("_text")))
    joined = join_dimension(data, headers, "file_name", "left")

    def field(name: str) -> Column:
        return F.try_element_at(F.col("_f"), F.col(f"pos_{name}"))

    txn, emp, ben, day, amt = (field(f) for f in FIELDS)
    header_ok = F.coalesce(F.col("header_ok"), F.lit(False))
    reason = (F.when(~header_ok, "bad_header")
              .when(F.size("_f") != len(FIELDS), "field_count")
              .when(~(txn.rlike(INTEGER_PATTERN) & txn.try_cast("bigint").isNotNull()), "bad_txn_id")
              .when(~_optional_integer(emp), "bad_employee_id")
              .when(~_optional_integer(ben), "bad_benefit_id")
              .when(~((day == "") | (day.rlike(DATE_PATTERN)
                                     & parse_date(day).isNotNull())), "bad_date")
              .when(~((amt == "") | amt.rlike(AMOUNT_PATTERN)), "bad_amount"))
    valid = F.col("reason").isNull() & ~F.col("blank")
    typed = joined.withColumn("reason", F.when(~F.col("blank"), reason))
    return typed.select(
        "line_id", "file_name", "received_at", "line_no", "line", "blank", "reason",
        F.when(valid, txn.try_cast("bigint")).alias("txn_id"),
        F.when(valid, _value_or_null(emp, emp.try_cast("bigint"))).alias("employee_id"),
        F.when(valid, _value_or_null(ben, ben.try_cast("bigint"))).alias("benefit_id"),
        F.when(valid, _value_or_null(day, parse_date(day))).alias("txn_date"),
        F.when(valid, _value_or_null(amt, amt.try_cast("decimal(18,2)"))).alias("amount"))


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed transactions from accepted lines."""
    return classified.where(~F.col("blank") & F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected non-blank data lines with the first failing reason and the raw text."""
    return classified.where(~F.col("blank") & F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def file_summary(landing: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: arrival time, data, blank, accepted and rejected line counts, header field order."""
    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    arrivals = landing.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("data_lines"),
        count_if(F.col("blank")).alias("blank_lines"),
        count_if(~F.col("blank") & F.col("reason").isNull()).alias("accepted"),
        count_if(~F.col("blank") & F.col("reason").isNotNull()).alias("rejected"))
    headers = file_headers(landing).select("file_name", "header_fields")
    out = arrivals.join(counts, "file_name", "left").join(headers, "file_name", "left")
    zero = F.lit(0).cast("long")
    return out.select("file_name", "received_at",
                      *[F.coalesce(c, zero).alias(c) for c in ("data_lines", "blank_lines", "accepted", "rejected")],
                      "header_fields")
