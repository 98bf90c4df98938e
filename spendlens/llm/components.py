"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from spendlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts the plan and outlives executors."""
    path = work_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's smallest connected node, for the nodes that have a smaller one."""
    nodes, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = inverse[:len(a)], inverse[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        old = root.copy()
        np.minimum.at(root, old[a], low)
        np.minimum.at(root, old[b], low)
        root = root[root]
        if (root == old).all():
            break
    below = root < np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links by a spanning forest, batch by batch."""
    a = b = np.empty(0, np.int64)
    for batch in batches:
        a = np.concatenate([a, batch.column(0).to_numpy()])
        b = np.concatenate([b, batch.column(1).to_numpy()])
        a, b = forest(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it is connected to.

    ``links`` has two long columns without nulls; the result has ``node`` and
    ``component`` for each node that appears in a link between different nodes.
    Each round contracts the links of every partition to a spanning forest,
    points every node's neighbours to the smallest of them, and stops when
    every node has one neighbour; the rounds' tables lie in the shared folder.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    links = stored(links.mapInArrow(_contract, "a long, b long"), "links")
    while True:
        # Every node's smallest neighbour, itself included; its larger neighbours then link to that one.
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        stars = both.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(stars.union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
                       .mapInArrow(_contract, "a long, b long").distinct(), "links")
        done = links.groupBy().agg(F.count("a"), F.count_distinct("a")).first()
        heads = links.select("b").join(links.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        if done[0] == done[1] and not heads:
            break
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
