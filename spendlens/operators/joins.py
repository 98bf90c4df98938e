"""Fact-to-dimension equi-joins whose strategy adaptive execution picks.

The plan states the join only.  At run time Spark broadcasts a side that it has
measured to be under ``spark.sql.autoBroadcastJoinThreshold`` bytes, and splits the
partitions of skewed keys otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on the shared column ``key``.

    ``how`` is ``inner`` or ``left``.  NULL keys never match.  A key matching
    k dimension rows yields k output rows, as in SQL.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    return fact.join(dim, key, how)


def join_rows(rows: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """:func:`join_dimension` for stored rows and a dimension that grows with them.

    Each task holds its part of the dimension and streams the rows past it, so that they are never sorted.
    """
    return join_dimension(rows, dim.hint("shuffle_hash"), key, how)


def near_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deal rows by a key over all shuffle partitions, before they are grouped by it.

    Grouping a stored log as it lies holds nearly every row of a file split in one task, and adaptive
    execution merges small partitions until their groups take much memory; a given number of
    partitions stays.  Rows of one key meet in one task, which holds a single group for them.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def flag_match(fact: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``fact[key]`` occurs in ``keys[key]``.

    ``keys`` is reduced to distinct values first, so duplicated dimension
    keys do not multiply fact rows.  A NULL key is flagged false.
    """
    present = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    joined = join_dimension(fact, present, key, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
