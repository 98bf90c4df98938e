"""Bring every block of one table together with every block of another.

Tasks form a grid: an asked block goes to all lanes of its place, a given block to
all places of its lane.  The blocks are shuffled, never broadcast: copied to all
lanes, even a small table would fill the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def _all(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


@dataclass(frozen=True)
class Grid:
    """How many places and lanes there are; their product is about the number of shuffle partitions."""

    places: int
    lanes: int

    @classmethod
    def of(cls, spark: SparkSession, asked_blocks: int, given_blocks: int, share: float) -> Grid:
        """The grid that copies least, where the asked rows are ``share`` times as many as the given ones."""
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        places = min(max(round(sqrt(tasks * share)), 1), asked_blocks)
        return cls(places, min(ceil(tasks / places), given_blocks))

    def asked(self, blocks: DataFrame) -> DataFrame:
        """Deal blocks evenly over the places, by the partition that holds them; store the result before use."""
        return blocks.withColumn("place", F.spark_partition_id() % self.places)

    def given(self, blocks: DataFrame) -> DataFrame:
        """Deal blocks evenly over the lanes, by the partition that holds them; store the result before use."""
        return blocks.withColumn("lane", F.spark_partition_id() % self.lanes)

    def pairs(self, asked: DataFrame, given: DataFrame) -> DataFrame:
        """All pairs of blocks; those of an asked block follow each other within a task."""
        # With more partitions than pairs of place and lane, few of these share a task.
        sides = [side.repartition(3 * self.places * self.lanes, "place", "lane") for side in (
            asked.withColumn("lane", _all(self.lanes)), given.withColumn("place", _all(self.places)))]
        return sides[0].hint("merge").join(sides[1], ["place", "lane"]).drop("place", "lane")
