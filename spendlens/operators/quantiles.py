"""Exact quantiles of large groups, by rank over sorted partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import materialize


def _sorted_rows(df: DataFrame, group: str, value: str, ties: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows sorted over all partitions, and where each partition's part of a group stands in it.

    The rows get a number ``_row``.  The parts tell their first row's number, their rows (``_n``), the
    group's rows before them and the position of its last row, counted from 0.
    """
    order = [group, value, *ties]
    rows = df.where(F.col(value).isNotNull()).select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    # Written once, because sorting anew might cut the partitions elsewhere.
    rows = materialize(rows.select("*", F.monotonically_increasing_id().alias("_row")))
    parts = rows.groupBy(group, F.shiftright("_row", 33).alias("_part")).agg(
        F.count("*").alias("_n"), F.min("_row").alias("_first"))
    in_order = Window.partitionBy(group).orderBy("_part")
    return rows, parts.withColumns({"_before": F.sum("_n").over(in_order) - F.col("_n"),
                                    "_last": F.sum("_n").over(Window.partitionBy(group)) - 1})


def exact_quartiles(df: DataFrame, group: str, value: str, ties: list[str]) -> DataFrame:
    """The interpolated first and third quartile of a decimal column in each group, times four.

    With n values sorted ascending and numbered from 0, the quantile p is the value at
    position p (n - 1), interpolated between its neighbours; four times a quartile needs no
    rounding.  Rows are sorted over all partitions by group, value and ``ties`` (columns that
    spread equal values); each partition's counts then tell which rows stand at the wanted
    positions, so no group has to fit in one task.  Columns: group, q1_x4, q3_x4.
    NULL values do not count; a NULL group is a group of its own.
    """
    rows, parts = _sorted_rows(df, group, value, ties)
    wanted = F.explode(F.array(*(
        F.struct(F.lit(k).alias("k"), (F.expr(f"{k} * _last DIV 4") + next_).alias("position"),
                 (F.lit(k) * F.col("_last") % 4 if next_ else 4 - F.lit(k) * F.col("_last") % 4).alias("weight"))
        for k in (1, 3) for next_ in (0, 1))))
    wanted = parts.select("_before", "_n", "_first", wanted.alias("w")).select("*", "w.*").where(
        "weight > 0 AND position >= _before AND position < _before + _n")
    found = wanted.select("k", "weight", (F.col("_first") + F.col("position") - F.col("_before")).alias("_row")).join(rows, "_row")
    share = F.col("weight").cast("decimal(1,0)") * F.col(value)
    return found.groupBy(group).agg(F.sum(F.when(F.col("k") == 1, share)).alias("q1_x4"),
                                    F.sum(F.when(F.col("k") == 3, share)).alias("q3_x4"))


def values_at_percent(df: DataFrame, group: str, value: str, ties: list[str],
                      levels: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """The value at each percentage of a group's rows, sorted ascending: of n rows, that at rank ceil(level n / 100).

    Levels are whole numbers from 1 to 100.  No group has to fit in one task.  Returns the rows with a value,
    written once (group, value and ``ties``), and the values found (group, level, value).
    """
    if not all(1 <= n <= 100 for n in levels):
        raise ValueError(f"levels must lie between 1 and 100: {list(levels)}")
    rows, parts = _sorted_rows(df, group, value, ties)
    wanted = parts.select("*", F.explode(F.array(*map(F.lit, levels))).alias("level")).withColumn(
        "_position", F.expr("(level * (_last + 1) + 99) DIV 100 - 1")).where(
        "_position >= _before AND _position < _before + _n")
    found = wanted.select("level", (F.col("_first") + F.col("_position") - F.col("_before")).alias("_row")).join(rows, "_row")
    return rows.drop("_row"), found.select(group, "level", value)
