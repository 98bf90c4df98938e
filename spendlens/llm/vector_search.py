"""Exact top-k search by inner product with a uniform threshold in three phases.

Vectors become integers and their dimensions are split into lists of partial scores.

1. Every block of candidates gives its best entries in one of the lists, with their whole
   scores; the k-th best of all is a cutoff that the final k-th score cannot miss.
2. The cutoff returns to the blocks.  List after list, an entry's partial scores so far and
   the norms of what is left bound its score; entries that cannot reach the cutoff drop out.
3. The remaining scores of the sufficient entries are computed and the best k are kept.

Queries meet candidates in blocks of fixed size, so neither side is collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from spendlens.llm.block_pairs import Grid
from spendlens.llm.components import stored

BLOCK_VECTORS = 4096
LISTS = 4


def _blocks(scale: int):
    """Pack rows (id, vector) into blocks of whole-number vectors; unusable vectors drop out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, v) for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    if v and None not in v]
            by_size: dict[int, list] = {}
            for i, v in rows:
                by_size.setdefault(len(v), []).append((i, v))
            for size, members in by_size.items():
                values = np.floor(scale * np.array([v for _, v in members], np.float64))
                good = np.isfinite(values).all(axis=1)
                ids = np.array([i for i, _ in members], np.int64)[good]
                for at in range(0, len(ids), BLOCK_VECTORS):
                    part = slice(at, at + BLOCK_VECTORS)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([size]), pa.array([int(ids[part][0])]), pa.array([ids[part].tobytes()]),
                        pa.array([values[good][part].tobytes()])], ["size", "first", "ids", "vectors"])
    return run


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k best scores, ties to the smaller id; ``ids`` ascend."""
    if scores.shape[1] <= k:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    kth = np.partition(scores, -k, axis=1)[:, -k][:, None]
    better = scores > kth
    tied = (scores == kth) & (np.cumsum(scores == kth, axis=1) <= k - better.sum(axis=1)[:, None])
    return np.nonzero(better | tied)[1].reshape(len(scores), k)


def sufficient_entries(left: np.ndarray, right: np.ndarray, cutoff: np.ndarray, cuts: list[np.ndarray],
                       skip: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of both sides whose inner product may reach the left row's cutoff, and those products.

    ``cuts`` are the lists of dimensions; pairs marked in ``skip`` take no part.
    """
    score, alive, done = np.zeros((len(left), len(right))), ~skip, 0
    for done, cut in enumerate(cuts, 1):
        score += left[:, cut] @ right[:, cut].T
        rest = np.concatenate([*cuts[done:], cut[:0]])
        norms = [np.sqrt((side[:, rest] ** 2).sum(axis=1)) * (1 + 1e-9) for side in (left, right)]
        alive &= score + norms[0][:, None] * norms[1] >= cutoff[:, None]
        # Few entries left: their remaining scores are computed one by one.
        if alive.mean() < 0.05:
            break
    rows, columns = np.nonzero(alive)
    found = score[rows, columns]
    for cut in cuts[done:]:
        found += np.einsum("ij,ij->i", left[:, cut][rows], right[:, cut][columns])
    return rows, columns, found


def _entries(k: int, lists: int, with_cutoff: bool):
    """Rows (query, vec, score) of pairs of blocks: the best entries of a list, or the best that reach the cutoff."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                order = np.argsort(ids, kind="stable")
                ids = ids[order]
                left = np.frombuffer(row["q_vectors"]).reshape(len(queries), -1)
                right = np.frombuffer(row["vectors"]).reshape(len(ids), -1)[order]
                known = dict(row.get("cutoffs") or [])
                cuts = np.array_split(np.arange(left.shape[1]), min(lists, left.shape[1]))
                for at in range(0, len(queries), 256):
                    q, asked = queries[at:at + 256], left[at:at + 256]
                    own = q[:, None] == ids[None, :]
                    if with_cutoff:
                        cutoff = np.array([known.get(i, -np.inf) for i in q.tolist()], np.float64)
                        r, c, found = sufficient_entries(asked, right, cutoff, cuts, own)
                        score = np.full(own.shape, -np.inf)
                        score[r, c] = found
                        chosen = _best(score, ids, k)
                        score = np.take_along_axis(score, chosen, axis=1)
                    else:
                        cut = cuts[int(ids[0]) % len(cuts)]
                        chosen = _best(np.where(own, -np.inf, asked[:, cut] @ right[:, cut].T), ids, k)
                        score = np.einsum("id,ijd->ij", asked, right[chosen])
                        score[np.take_along_axis(own, chosen, axis=1)] = -np.inf
                    r, c = np.nonzero(np.isfinite(score))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(r), row["q_size"])), pa.array(np.full(len(r), row["q_first"])),
                        pa.array(q[r]), pa.array(ids[chosen[r, c]]), pa.array(score[r, c].astype(np.int64))],
                        ["q_size", "q_first", "query", "vec", "score"])
    return run


def _spread(df: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """A table's vectors in full blocks, and how many vectors there are."""
    df = df.select(df[key].cast("long").alias("id"), vector).where("id IS NOT NULL")
    n = df.count()
    return df.repartition(n // BLOCK_VECTORS + 1), n


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, scale: int = 256, lists: int = LISTS,
          key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's k candidates with the highest integer inner product, ties to the smaller key.

    Components become floor(scale * x).  Returns ``query_id``, ``rank`` (from 1),
    the candidate's key and ``score``; fewer rows where there are fewer other
    candidates of the query's number of dimensions.  A candidate with the query's
    own key is left out; vectors that are null, empty or hold a null or
    non-finite component take no part.  Keys are longs and name one vector each.
    """
    block = "size long, first long, ids binary, vectors binary"
    asked, n_asked = _spread(queries, key, vector)
    given, n_given = _spread(candidates, key, vector)
    grid = Grid.of(queries.sparkSession, n_asked // BLOCK_VECTORS + 1, n_given // BLOCK_VECTORS + 1, n_asked / max(n_given, 1))
    asked = stored(grid.asked(asked.mapInArrow(_blocks(scale), block).toDF("q_size", "q_first", "q_ids", "q_vectors")), "queries")
    given = stored(grid.given(given.mapInArrow(_blocks(scale), block)), "candidates")

    def entries(asked: DataFrame, with_cutoff: bool) -> DataFrame:
        pairs = grid.pairs(asked, given).where("size = q_size").drop("size", "first")
        return pairs.mapInArrow(_entries(k, lists, with_cutoff),
                                "q_size long, q_first long, query long, vec long, score long")

    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    ranked = entries(asked, False).distinct().withColumn("rank", F.row_number().over(by_score)).where(f"rank <= {k}")
    cutoffs = ranked.where(f"rank = {k}").groupBy("q_size", "q_first").agg(
        F.map_from_entries(F.collect_list(F.struct("query", "score"))).alias("cutoffs"))
    asked = stored(asked.join(cutoffs, ["q_size", "q_first"], "left"), "cutoffs")
    return entries(asked, True).withColumn("rank", F.row_number().over(by_score)).where(f"rank <= {k}").select(
        F.col("query").alias("query_id"), "rank", F.col("vec").alias(key), "score")
