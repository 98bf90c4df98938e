"""Window operators over already-aggregated panels.

These run after the fact table has been reduced to one row per group, so a
window partition holds at most one row per month (or per employee for the
leaderboards, where a group limit is applied before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import exact_percent, round_money


def share_within(df: DataFrame, partition: list[str], value: str, out: str, scale: int = 2) -> DataFrame:
    """``out`` = 100 * value / (sum of value over the partition), exact, rounded half up.

    NULL values are ignored in the partition sum; a NULL or zero sum gives NULL.
    """
    w = Window.partitionBy(*partition)
    with_total = df.withColumn("_group_total", F.sum(value).over(w))
    return with_total.withColumn(out, exact_percent(F.col(value), F.col("_group_total"), scale)).drop("_group_total")


def rank_within(df: DataFrame, partition: list[str], value: str, out: str = "pos") -> DataFrame:
    """Descending ``rank()`` (shared positions, gaps after ties; NULLs last)."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(out, F.rank().over(w).cast("long"))


def number_within(df: DataFrame, partition: list[str], order: list[Column], out: str = "pos") -> DataFrame:
    """1-based ``row_number()`` in the given order (unique positions)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("long"))


def keep_top(df: DataFrame, position: str, n: int) -> DataFrame:
    """Keep rows with ``position <= n``.

    Placed directly above its ranking window, Spark plans a group limit that
    trims each partition to its top rows before the shuffle.
    """
    return df.where(F.col(position) <= n)


def rows_moving_sum_count(value: str, partition: list[str], order: str, size: int = 3):
    """Window sum and non-NULL count of ``value`` over this row and ``size - 1`` earlier rows."""
    w = Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_first()).rowsBetween(-(size - 1), 0)
    return F.sum(value).over(w), F.count(value).over(w)


def moving_average_rounded(df: DataFrame, partition: list[str], order: str, value: str, out: str,
                           size: int = 3, scale: int = 2) -> DataFrame:
    """Mean of the non-NULL decimal ``value`` over the current and ``size - 1`` previous rows,
    rounded half up.  Rows, not calendar periods: a missing month is skipped."""
    w = Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_first()).rowsBetween(-(size - 1), 0)
    return df.withColumn(out, round_money(F.avg(value).over(w), scale))


def moving_average(df: DataFrame, partition: list[str], order: str, value: str, out: str,
                   size: int = 3) -> DataFrame:
    """Unrounded mean over the current and ``size - 1`` previous rows, as a double.

    The decimal window sum is exact; it is converted to double and divided by
    the count, so the mean keeps full double precision.
    """
    total, count = rows_moving_sum_count(value, partition, order, size)
    return df.withColumn(out, total.cast("double") / count)


def calendar_moving_average(df: DataFrame, partition: list[str], month: str, value: str, out: str,
                            months: int = 3) -> DataFrame:
    """Sum of ``value`` over this month and the ``months - 1`` calendar months before it,
    divided by ``months``; months without a row count as zero."""
    index = F.year(month) * 12 + F.month(month)
    w = Window.partitionBy(*partition).orderBy(index).rangeBetween(-(months - 1), 0)
    return df.withColumn(out, F.sum(value).over(w).cast("double") / float(months))


def head_per_group(df: DataFrame, partition: list[str], order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows of each group in ``order``, cutting through ties."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n).drop("_n")
