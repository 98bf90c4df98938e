"""Log-likelihood of every document under models learnt from the corpus.

Two models score each document: smoothed word frequencies over all learning
documents, and a gated recurrent model.  The recurrent model knows the words that
occur at least ``least_count`` times, and so more words the larger the corpus is; any
other word counts as one unknown word times its smoothed share among these, so its
probabilities still add up to one.

Documents form blocks of bounded size.  A block's distinct words are counted once
and sent to the task of their hash, which returns the corpus counts of words that
other blocks hold, too.  The recurrent model is trained on all learning
documents, in parallel parts whose parameters are averaged after each round; every
round reads three times as much as the one before, and larger corpora have more rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spendlens.llm.components import stored
from spendlens.llm.gated_language_model import GatedModel
from spendlens.llm.row_blocks import pack_rows, unpack_rows
from spendlens.llm.text_arrays import U64, Texts, text_slices

BLOCK_BYTES = 16_000_000
# Least text in one part of a round of training, and text for each byte of the model that a part returns.
PART_BYTES = 3_000_000
BYTES_PER_MODEL_BYTE = 8
END = np.array([0x5851F42D4C957F2D], U64)
SMOOTHING = 0.1


def least_count(n_bytes: int) -> int:
    """How often a word must occur in a corpus of this size for the recurrent model to know it.

    At most ``200 * n_bytes ** (1 / 3)`` words can: some 3,500 do in half a gigabyte of text.
    """
    return max(2, round(n_bytes ** (2 / 3) / 400))


def round_shares(n_parts: float) -> list[float]:
    """Shares of the learning documents in each round of training; together these are all."""
    rounds = max(3, math.ceil(math.log(max(n_parts, 1), 3)))
    return [3 ** i * 2 / (3 ** rounds - 1) for i in range(rounds)]


def words_with_end(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and a closing end word, and the texts' offsets."""
    lowered = texts.lowered()
    spans = lowered.words
    offsets = spans.offsets + np.arange(len(texts) + 1)
    words = np.repeat(END, offsets[-1])
    inner = np.ones(len(words), bool)
    inner[offsets[1:] - 1] = False
    words[inner] = lowered.hashes(spans.starts, spans.ends)
    return words, offsets


class Block:
    """A block's documents: their words' places among its distinct ones, and counts in those learnt from."""

    def __init__(self, docs: pa.Table):
        words, ends, rows = [np.empty(0, U64)], [np.zeros(1, np.int64)], []
        for batch in unpack_rows(docs):
            for part, texts in text_slices(batch, "text"):
                found, offsets = words_with_end(texts)
                words.append(found)
                ends.append(offsets[1:] + ends[-1][-1])
                rows.append(part.select(["doc", "learn"]))
        self.rows, self.offsets = pa.Table.from_batches(rows), np.concatenate(ends)
        self.words, self.place = np.unique(np.concatenate(words), return_inverse=True)
        learn = np.repeat(self.rows.column("learn").to_numpy(), np.diff(self.offsets))
        self.counts = np.bincount(self.place[learn], minlength=len(self.words))


def _send_counts(buckets: int):
    def run(docs: pa.Table) -> pa.Table:
        own = Block(docs)
        words, counts = own.words, own.counts
        bucket = (words % U64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bounds = np.append(np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)), len(order))
        parts = [order[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.table({"bucket": pa.array([int(bucket[p[0]]) for p in parts], pa.int64()),
                         "block": pa.array([docs.column("block")[0].as_py()] * len(parts), pa.int64()),
                         "words": pa.array([words[p].tobytes() for p in parts], pa.binary()),
                         "counts": pa.array([counts[p].astype(np.uint32).tobytes() for p in parts], pa.binary())})
    return run


def _corpus_counts(least: int):
    """Add up a bucket's counts; rows come sorted by bucket.

    Gives each block the totals of its words that other blocks hold, too, and one row without a
    block with the words that occur ``least`` times and the end, the number of distinct words and of all tokens.
    """
    def answer(held: list) -> pa.RecordBatch:
        words = [np.frombuffer(w, U64) for _, w, _ in held]
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(place, np.concatenate([np.frombuffer(c, np.uint32) for *_, c in held])).astype(np.int64)
        shared = np.bincount(place) > 1
        rows, at = [], 0
        for (block, _, _), own in zip(held, words):
            mine = place[at:at + len(own)]
            at += len(own)
            use = shared[mine]
            rows.append((block, own[use].tobytes(), total[mine[use]].tobytes(), 0, 0))
        top = np.flatnonzero((total >= least) | (distinct == END[0]) & (total > 0))
        rows.append((None, distinct[top].tobytes(), total[top].tobytes(), int((total > 0).sum()), int(total.sum())))
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                          ["block", "words", "totals", "n_distinct", "n_tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for bucket, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current and held:
                    yield answer(held)
                    held = []
                current = bucket
                held.append(row)
        if held:
            yield answer(held)
    return run


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, totals in zip(*(c.to_pylist() for c in batch.columns)):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(words, np.int64)),
                                              pa.array(np.frombuffer(totals, np.int64))], ["word", "total"])


class Vocabulary:
    """Numbers of the known words by frequency, then of the unknown word and of the end."""

    def __init__(self, words: np.ndarray, totals: np.ndarray, n_tokens: int, n_distinct: int):
        is_end = words == END[0]
        n_ends = int(totals[is_end].sum())
        words, totals = words[~is_end], totals[~is_end]
        order = np.argsort(words)
        self.words, self.number = words[order], order
        self.unknown, self.end = len(words), len(words) + 1
        self.frequency = np.append(totals, [max(n_tokens - n_ends - totals.sum(), 0), n_ends]).astype(float)
        self.n_tokens = n_tokens
        self.mass = n_tokens + SMOOTHING * (n_distinct + 1)
        self.unknown_mass = self.mass - (totals + SMOOTHING).sum() - (n_ends + SMOOTHING) * (n_ends > 0)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        out = np.full(len(words), self.unknown)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = self.words[at] == words
            out[known] = self.number[at[known]]
        out[words == END[0]] = self.end
        return out


def _train_part(vocabulary: Vocabulary, model: GatedModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [words_with_end(texts)[0] for batch in batches for _, texts in text_slices(batch, "text")]
        if words:
            stream = vocabulary.numbers(np.concatenate(words))
            own = model.with_bytes(model.to_bytes())
            own.train(stream, vocabulary.end)
            yield pa.RecordBatch.from_arrays([pa.array([own.to_bytes()]), pa.array([len(stream)])], ["model", "n"])
    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, weight = 0.0, 0
    for batch in batches:
        for model, n in zip(*(c.to_pylist() for c in batch.columns)):
            total = total + n * np.frombuffer(model, np.float32).astype(np.float64)
            weight += n
    if weight:
        yield pa.RecordBatch.from_arrays([pa.array([(total / weight).astype(np.float32).tobytes()]),
                                          pa.array([weight])], ["model", "n"])


def train_model(docs: DataFrame, vocabulary: Vocabulary, n_bytes: int) -> GatedModel:
    """Train on the learning documents, each round on others and from the average of the last one's parts."""
    model = GatedModel.initial(vocabulary.frequency)
    place = F.pmod(F.xxhash64("doc", F.lit("training")), F.lit(1 << 40)) / (1 << 40)
    n_parts = n_bytes / max(PART_BYTES, BYTES_PER_MODEL_BYTE * len(model.to_bytes()))
    low = 0.0
    shares = round_shares(n_parts)
    for i, share in enumerate(shares):
        high = low + share if i < len(shares) - 1 else 1.0
        parts = max(1, round(share * n_parts))
        chosen = docs.where(F.col("learn") & (place >= low) & (place < high)).select("text")
        trained = chosen.repartition(parts).mapInArrow(_train_part(vocabulary, model), "model binary, n long")
        lanes = max(1, round(parts ** 0.5))
        row = trained.repartition(lanes).mapInArrow(_average, trained.schema).repartition(1).mapInArrow(
            _average, trained.schema).first()
        model = model.with_bytes(row.model) if row else model
        low = high
    return model


def _score(vocabulary: Vocabulary, model: GatedModel):
    def run(docs: pa.Table, counts: pa.Table) -> pa.Table:
        own = Block(docs)
        distinct, total, place, offsets = own.words, own.counts, own.place, own.offsets
        for words, totals in zip(counts.column("words").to_pylist(), counts.column("totals").to_pylist()):
            total[np.searchsorted(distinct, np.frombuffer(words, U64))] = np.frombuffer(totals, np.int64)
        log = np.log10((total + SMOOTHING) / vocabulary.mass)
        numbers = vocabulary.numbers(distinct)
        # An unknown word's share among the unknown ones.
        share = np.where(numbers == vocabulary.unknown,
                         np.log10((total + SMOOTHING) / max(vocabulary.unknown_mass, SMOOTHING)), 0.0)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        add = lambda values: np.bincount(doc, values[place], len(offsets) - 1)
        score = model.score(numbers[place], offsets, vocabulary.end) / np.log(10) + add(share)
        return pa.table({"doc": own.rows.column("doc"), "learn": own.rows.column("learn"), "n_tokens": np.diff(offsets),
                         "n_known": add((total > 0).astype(float)).astype(np.int64), "base_score": add(log),
                         "score": score})
    return run


def score_documents(df: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document with models learnt from the rows for which ``learn`` holds.

    Returns the key, ``held_out`` (not learnt from), ``n_tokens`` (words and one
    end), ``n_known`` (tokens that the learning documents hold), ``train_tokens``
    (all of theirs), ``base_score`` and ``score`` (log10 probability by word
    frequencies and by the recurrent model).  The key is a long.  A null text
    counts as empty: an end alone.  Repeated rows are scored each.
    """
    docs = df.select(F.col(key).cast("long").alias("doc"), F.coalesce(learn, F.lit(False)).alias("learn"),
                     F.col(text).alias("text"))
    size = docs.select(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    blocks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES + 1)
    placed = pack_rows(docs.select(F.pmod(F.xxhash64("doc"), F.lit(blocks)).alias("block"), "doc", "learn", "text"))
    sent = placed.groupBy("block").applyInArrow(_send_counts(blocks),
                                                "bucket long, block long, words binary, counts binary")
    counts = stored(sent.repartition(blocks, "bucket").sortWithinPartitions("bucket").mapInArrow(
        _corpus_counts(least_count(size)), "block long, words binary, totals binary, n_distinct long, n_tokens long"), "counts")
    sums = counts.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_distinct"), F.lit(0))).first()
    top = counts.where("block IS NULL").select("words", "totals").mapInArrow(_frequent, "word long, total long")
    top = top.orderBy(F.desc("total"), "word").toPandas()
    vocabulary = Vocabulary(top["word"].to_numpy(np.int64).view(U64), top["total"].to_numpy(np.int64), *sums)
    model = train_model(docs, vocabulary, size)
    scored = placed.groupBy("block").cogroup(counts.where("block IS NOT NULL").groupBy("block")).applyInArrow(
        _score(vocabulary, model),
        "doc long, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("doc").alias(key), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
