"""Mine hard negatives: vectors of another label that score almost as high as a positive.

Anchors are laid out as a spanning tree of nearest neighbours.  A candidate's score
with a parent anchor, plus or minus the edge's length times the candidate's norm,
bounds its score with the child.  Only candidates whose bounds overlap the window
that an anchor looks for are scored again; the others pass their bounds on.

Anchors and candidates meet in blocks of fixed size, so neither side is collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from spendlens.llm.block_pairs import Grid
from spendlens.llm.components import stored

ANCHORS, CANDIDATES = 1024, 4096
_BLOCK = "size long, first long, ids binary, labels binary, vectors binary"


def _blocks(scale: int, most: int):
    """Pack rows (id, label, vector) into blocks of whole-number vectors; unusable vectors drop out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list] = {}
            for row in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if row[2] and None not in row[2]:
                    by_size.setdefault(len(row[2]), []).append(row)
            for size, rows in by_size.items():
                values = np.floor(scale * np.array([v for _, _, v in rows], np.float64))
                good = np.isfinite(values).all(axis=1)
                ids, labels = (np.array([r[c] for r in rows], np.int64)[good] for c in (0, 1))
                for at in range(0, len(ids), most):
                    part = slice(at, at + most)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size]), pa.array([int(ids[at])]),
                         *(pa.array([x[part].tobytes()]) for x in (ids, labels, values[good]))],
                        ["size", "first", "ids", "labels", "vectors"])
    return run


class AnchorTree:
    """Anchors in the order in which a spanning tree reaches them, with parents and edge lengths."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, n = vectors, len(vectors)
        self.order, self.parent, self.length = [0], np.full(n, -1), np.full(n, np.inf)
        self.children, open_ = np.zeros(n, np.int64), np.ones(n, bool)
        squares = (vectors * vectors).sum(axis=1)
        open_[0], last = False, 0
        while open_.any():
            away = np.sqrt(np.maximum(squares + squares[last] - 2 * (vectors @ vectors[last]), 0))
            nearer = open_ & (away < self.length)
            self.length[nearer], self.parent[nearer] = away[nearer], last
            last = int(np.argmin(np.where(open_, self.length, np.inf)))
            open_[last] = False
            self.order.append(last)
            self.children[self.parent[last]] += 1

    def scores(self, candidates: np.ndarray, overlaps) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each anchor with the candidates that ``overlaps(anchor, low, high)`` selects and their scores."""
        norms = np.sqrt((candidates * candidates).sum(axis=1))
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        left = self.children.copy()
        for anchor in self.order:
            parent = int(self.parent[anchor])
            if parent < 0:
                low, high = np.full(len(candidates), -np.inf), np.full(len(candidates), np.inf)
            else:
                # The margin covers rounding in lengths and norms; scores themselves are whole numbers.
                margin = self.length[anchor] * norms * (1 + 1e-9) + 1e-3
                low, high = bounds[parent][0] - margin, bounds[parent][1] + margin
                left[parent] -= 1
                if not left[parent]:
                    del bounds[parent]
            # The first anchor's scores start all other bounds.
            chosen = np.flatnonzero(overlaps(anchor, low, high)) if parent >= 0 else np.arange(len(candidates))
            exact = candidates[chosen] @ self.vectors[anchor]
            if left[anchor]:
                low[chosen] = high[chosen] = exact
                bounds[anchor] = low, high
            yield anchor, chosen, exact


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.arange(len(scores))


def _pairs_of_blocks(k: int, percent: int, negatives: bool):
    """The best positives of each anchor in a block of candidates, or the best negatives of each window."""
    def positives_of(tree, row, a_ids, a_labels, ids, labels, vectors):
        def overlaps(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = (labels == a_labels[anchor]) & (ids != a_ids[anchor])
            sure = low[same]
            return same & (high >= np.partition(sure, -k)[-k]) if len(sure) > k else same

        for anchor, chosen, exact in tree.scores(vectors, overlaps):
            fit = (labels[chosen] == a_labels[anchor]) & (ids[chosen] != a_ids[anchor])
            chosen, exact = chosen[fit], exact[fit]
            best = _best(exact, ids[chosen], k)
            yield anchor, np.zeros(len(best), np.int64), ids[chosen[best]], exact[best]

    def negatives_of(tree, row, a_ids, a_labels, ids, labels, vectors):
        windows: dict[int, list[int]] = {}
        for window in row["windows"]:
            windows.setdefault(window["anchor"], []).append(window["score"])

        def overlaps(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            tops = windows.get(int(a_ids[anchor]))
            if not tops:
                return np.zeros(len(ids), bool)
            return (labels != a_labels[anchor]) & (100 * high >= percent * min(tops)) & (low <= max(tops))

        for anchor, chosen, exact in tree.scores(vectors, overlaps):
            other = labels[chosen] != a_labels[anchor]
            chosen, exact = chosen[other], exact[other]
            for top in windows.get(int(a_ids[anchor]), []):
                inside = np.flatnonzero((100 * exact >= percent * top) & (exact <= top))
                best = inside[_best(exact[inside], ids[chosen[inside]], k)]
                yield anchor, np.full(len(best), top), ids[chosen[best]], exact[best]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                a_ids, a_labels = np.frombuffer(row["a_ids"], np.int64), np.frombuffer(row["a_labels"], np.int64)
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
                if held != (row["a_size"], row["a_first"]):
                    held = row["a_size"], row["a_first"]
                    tree = AnchorTree(np.frombuffer(row["a_vectors"]).reshape(len(a_ids), -1))
                find = negatives_of if negatives else positives_of
                found = list(find(tree, row, a_ids, a_labels, ids, labels,
                                  np.frombuffer(row["vectors"]).reshape(len(ids), -1)))
                n = [len(f[1]) for f in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(sum(n), row["a_size"])), pa.array(np.full(sum(n), row["a_first"])),
                    pa.array(np.repeat(a_ids[[f[0] for f in found]], n)),
                    *(pa.array(np.concatenate([f[c] for f in found]).astype(np.int64)) for c in (1, 2, 3))],
                    ["a_size", "a_first", "anchor", "top", "vec", "score"])
    return run


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score nearly as high.

    ``anchors`` selects the anchor rows.  Components become floor(scale * x), and a
    score is the integer inner product with the anchor; higher scores come first,
    ties by the smaller key.  Positives are the best other rows of the anchor's
    label.  A negative has another label and a score between ``percent`` % of the
    positive's and the positive's own.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``;
    fewer rows where fewer exist, none for an anchor without positives or where a
    positive's score is negative.  Rows without a key, label or vector, and vectors
    that are empty or hold a null or non-finite component, take no part; vectors
    meet those with as many dimensions.  Keys are longs, labels whole numbers, and
    a key names one row: one that repeats an anchor's key is never its partner.
    """
    usable = vectors.select(vectors[key].cast("long").alias("id"), vectors[label].cast("long").alias("group"),
                            vectors[vector].alias("vector"), anchors.alias("is_anchor"))
    usable = usable.where("id IS NOT NULL AND `group` IS NOT NULL")
    size = usable.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors")).first()
    given_blocks, anchor_blocks = size.n // CANDIDATES + 1, size.anchors // ANCHORS + 1

    grid = Grid.of(vectors.sparkSession, anchor_blocks, given_blocks, size.anchors / max(size.n, 1))

    def packed(rows: DataFrame, blocks: int, most: int) -> DataFrame:
        return rows.select("id", "group", "vector").repartition(blocks).mapInArrow(_blocks(scale, most), _BLOCK)

    asked = stored(grid.asked(packed(usable.where("is_anchor"), anchor_blocks, ANCHORS).toDF(
        "a_size", "a_first", "a_ids", "a_labels", "a_vectors")), "anchors")
    given = stored(grid.given(packed(usable, given_blocks, CANDIDATES)), "candidates")

    def found(asked: DataFrame, k: int, with_windows: bool) -> DataFrame:
        pairs = grid.pairs(asked, given).where("size = a_size").drop("size", "first")
        rows = pairs.mapInArrow(_pairs_of_blocks(k, percent, with_windows),
                                "a_size long, a_first long, anchor long, top long, vec long, score long")
        best = Window.partitionBy("anchor", "top").orderBy(F.desc("score"), "vec")
        return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    near = stored(found(asked, positives, False), "positives")
    windows = near.select("a_size", "a_first", "anchor", "score").distinct().groupBy("a_size", "a_first").agg(
        F.collect_list(F.struct("anchor", "score")).alias("windows"))
    hard = found(asked.join(windows, ["a_size", "a_first"]), negatives, True)
    return near.select("anchor", F.col("vec").alias("positive_id"), F.col("score").alias("top")).join(
        hard, ["anchor", "top"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec").alias("negative_id"),
        F.col("top").alias("positive_score"), F.col("score").alias("negative_score"))
