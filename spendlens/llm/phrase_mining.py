"""Mine collocations: phrases whose words occur together more often than their parts suggest.

1. Words are counted.  The frequent ones, of which a bounded number can exist, tell
   how often any pair or triple of words can occur at most.
2. Every word position is a suffix of up to four words.  Suffixes go to blocks by their
   two leading words; a pair that may be too large for a block is dealt by the
   following words over several, and its partial counts are added up afterwards.
3. Each block sorts its suffix pointers with a three-way quicksort, word by word.  The
   sizes of equal partitions are the phrases' counts; infrequent partitions are abandoned.
4. Frequent phrases are scored at their weakest cut, and dropped inside longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from spendlens.llm.components import stored
from spendlens.llm.text_arrays import LOWER, U64, Texts, as_texts, mix, returning_memory, text_slices

LONGEST = 4
# Suffixes that a block holds on average, and that one pair of words may add to it.
BLOCK_SUFFIXES = 700_000
PAIR_SUFFIXES = 250_000
# Most frequent words that are sent to all tasks.
FREQUENT_WORDS = 1 << 18
# Suffixes that a task gathers before it sends them to their blocks.
GATHERED_SUFFIXES = 600_000

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_BLANKED = LOWER.copy()
_BLANKED[_BREAK] = 32


@dataclass(frozen=True)
class Collocations:
    """Which phrases count, when a longer one replaces them, and how many are reported by language."""

    min_count: int = 30
    absorbed_percent: int = 80
    scale: int = 2_000_000
    most: int = 2000


def language_keys(langs: pa.Array) -> np.ndarray:
    """Keys of languages, scrambled once more than words, so that the word "es" in "en" is not "en" in "es"."""
    names = as_texts(langs)
    return mix(names.hashes(names.offsets[:-1], names.offsets[1:]) + U64(1))


def phrase_words(texts: Texts, langs: np.ndarray) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Lower-cased texts, a key of each word within its language, and how many words of its piece follow."""
    plain = Texts(_BLANKED[texts.data], texts.offsets)
    words = plain.words
    keys = mix(plain.hashes(words.starts, words.ends) ^ langs[words.doc])
    piece = np.cumsum(_BREAK[texts.data])[words.starts] if len(keys) else np.empty(0, np.int64)
    ends = np.ones(len(keys), bool)
    ends[:-1] = (piece[1:] != piece[:-1]) | (words.doc[1:] != words.doc[:-1])
    last = np.flatnonzero(ends)
    follow = last[np.searchsorted(last, np.arange(len(keys)))] - np.arange(len(keys))
    return plain, np.maximum(keys, U64(1)), follow


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, lang, word, n) of each slice's distinct words."""
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            plain, keys, _ = phrase_words(texts, language_keys(rows.column(0)))
            keys, first, n = np.unique(keys, return_index=True, return_counts=True)
            raw, words = plain.data.tobytes(), plain.words
            spelled = [raw[s:e].decode() for s, e in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), rows.column(0).take(pa.array(words.doc[first])),
                                              pa.array(spelled, pa.string()), pa.array(n)], ["key", "lang", "word", "n"])


def _packed(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Suffixes (block, split, words...) counted and compressed: a row (block, n, rows) for each block."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    new[0] = True
    for i, column in enumerate(columns):
        columns[i] = column = column[order]
        new[1:] |= column[1:] != column[:-1]
    at = np.flatnonzero(new)
    block, *values = (c[at] for c in columns)
    values.append(np.diff(np.append(at, len(order))).astype(np.int32))
    bounds = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block))
    rows = [pa.compress(b"".join(v[low:high].tobytes() for v in values), "zstd", asbytes=True)
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return pa.RecordBatch.from_arrays([pa.array(block[bounds[:-1]]), pa.array(np.diff(bounds)), pa.array(rows, pa.binary())],
                                      ["block", "n", "rows"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's suffixes: whether each is dealt over several blocks, its words, and how often it occurs."""
    sizes = table.column("n").to_pylist()
    split, weight = np.empty(sum(sizes), np.int8), np.empty(sum(sizes), np.int32)
    words, at = np.empty((LONGEST, sum(sizes)), U64), 0
    for n, rows in zip(sizes, table.column("rows")):
        data = pa.decompress(rows.as_buffer(), n * (5 + 8 * LONGEST), "zstd")
        split[at:at + n] = np.frombuffer(data, np.int8, n)
        words[:, at:at + n] = np.frombuffer(data, U64, n * LONGEST, n).reshape(LONGEST, n)
        weight[at:at + n] = np.frombuffer(data, np.int32, n, n * (1 + 8 * LONGEST))
        at += n
    return split, words, weight


def _suffixes(blocks: int, frequent: np.ndarray, counts: np.ndarray, most: int):
    """Deal every suffix of two words and more to its block; ``counts`` belong to the frequent words.

    A word that is not frequent occurs at most ``most`` times, and so does every
    phrase that holds it.
    """
    def parts(keys: np.ndarray, follow: np.ndarray) -> list[np.ndarray]:
        bound = np.full(len(keys), most)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
            bound = np.where(frequent[at] == keys, counts[at], most)
        start = np.flatnonzero(follow)
        words = [keys[start], keys[start + 1]]
        pair = np.minimum(bound[start], bound[start + 1])
        for k in range(2, LONGEST):
            there = follow[start] >= k
            at = np.where(there, start + k, 0)
            words.append(np.where(there, keys[at], U64(0)))
            if k == 2:
                triple = np.where(there, np.minimum(pair, bound[at]), 1)
        spread, deeper = (-(-n // most) for n in (pair, triple))
        block = mix(words[0] * U64(3) ^ words[1]) % U64(blocks)
        block += mix(words[2]) % spread.astype(U64) + mix(words[3] ^ U64(1)) % deeper.astype(U64)
        split = (spread > 1).astype(np.int8) + (deeper > 1)
        return [(block % U64(blocks)).astype(np.int64), split, *words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                _, keys, follow = phrase_words(texts, language_keys(rows.column(0)))
                held.append(parts(keys, follow))
                size += len(held[-1][0])
                if size >= GATHERED_SUFFIXES:
                    yield _packed([np.concatenate(c) for c in zip(*held)])
                    held, size = [], 0
        if size:
            yield _packed([np.concatenate(c) for c in zip(*held)])
    return run


def equal_partitions(words: np.ndarray, weight: np.ndarray, pointers: np.ndarray, starts: np.ndarray, depth: int,
                     least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort suffix pointers word by word and yield the phrases that occur ``least`` times or more.

    ``words[d]`` holds every suffix's word at depth d, 0 behind its end.  The
    pointers lie in partitions, beginning at ``starts``, whose suffixes agree in
    their first ``depth`` words.  All partitions take a step together: a pivot word
    splits each into smaller, equal and larger; the equal one is a phrase and goes on
    to its next word.  Yields (length, one suffix of each phrase, counts).
    """
    depths = np.full(len(starts), depth)
    while len(pointers):
        sizes = np.diff(np.append(starts, len(pointers)))
        part = np.repeat(np.arange(len(starts)), sizes)
        word = words[depths[part], pointers]
        pivot = word[starts + sizes // 2][part]
        side = 3 * part + (word >= pivot) + (word > pivot)
        n = np.bincount(side, weights=weight[pointers], minlength=3 * len(starts)).astype(np.int64)
        rows = np.bincount(side, minlength=3 * len(starts))
        equal = np.zeros(len(n), bool)
        equal[1::3] = words[depths, pointers[starts + sizes // 2]] > 0
        found = np.flatnonzero(equal & (n >= least))
        order = np.argsort(side, kind="stable")
        pointers = pointers[order]
        first = np.cumsum(rows) - rows
        lengths = depths[found // 3] + 1
        for length in np.unique(lengths).tolist():
            here = found[lengths == length]
            yield length, pointers[first[here]], n[here]
        # Ended suffixes, whole phrases and infrequent partitions take no further part.
        at = np.arange(len(n))
        new_depths = depths[at // 3] + (at % 3 == 1)
        stay = (n >= least) & ((at % 3 != 1) | equal) & (new_depths < LONGEST)
        pointers = pointers[np.repeat(stay, rows)]
        starts = np.cumsum(rows[stay]) - rows[stay]
        depths = new_depths[stay]


def _phrases_of_block(least: int):
    """Rows (words, n): counts of a block's phrases, partial ones where the phrase is dealt over several blocks."""
    def run(table: pa.Table) -> pa.Table:
        split, words, weight = _unpacked(table)
        # Suffixes meet by their leading pair, as they did on the way here.
        pair = mix(words[0] * U64(3) ^ words[1])
        pointers = np.argsort(pair)
        new = np.flatnonzero(np.append(True, np.diff(pair[pointers]) > 0))
        n = np.add.reduceat(weight[pointers], new, dtype=np.int64)
        out = []

        def add(length: int, at: np.ndarray, n: np.ndarray) -> None:
            flat = np.ascontiguousarray(words[:length, at].T).ravel().view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, length, dtype=np.int32)), pa.array(flat))
            out.append(pa.table([lists, pa.array(n)], ["words", "n"]))

        shared = split[pointers[new]] > 0
        told = shared | (n >= least)
        add(2, pointers[new[told]], n[told])
        # Triples of a shared pair may be shared too; these are counted whatever their size.
        loose = np.flatnonzero((split == 2) & (words[2] > 0))
        if len(loose):
            triple = mix(pair[loose] ^ words[2][loose])
            _, first, inverse = np.unique(triple, return_index=True, return_inverse=True)
            add(3, loose[first], np.bincount(inverse, weights=weight[loose]).astype(np.int64))
        sizes = np.diff(np.append(new, len(pointers)))
        pointers = pointers[np.repeat(n >= least, sizes)]
        sizes = sizes[n >= least]
        for length, at, n in equal_partitions(words, weight, pointers, np.cumsum(sizes) - sizes, 2, least):
            whole = (split[at] < 2) | (length > 3)
            add(length, at[whole], n[whole])
        return pa.concat_tables(out)
    return run


def phrase_counts(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Phrases of two to four words (as keys) that occur ``least`` times or more in their language.

    ``docs`` has lang and text; ``words`` is their table of counted words.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    most = max(PAIR_SUFFIXES, total // FREQUENT_WORDS)
    # At most FREQUENT_WORDS words can be that frequent.
    frequent = words.where(F.col("n") > most).select("key", "n").toPandas()
    keys = frequent["key"].to_numpy(np.int64).view(U64)
    order = np.argsort(keys)
    blocks = total // BLOCK_SUFFIXES + 1
    deal = _suffixes(blocks, keys[order], frequent["n"].to_numpy(np.int64)[order], most)
    dealt = docs.mapInArrow(returning_memory(deal), "block long, n long, rows binary")
    found = dealt.groupBy("block").applyInArrow(_phrases_of_block(least), "words array<long>, n long")
    return found.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _parts(length: int) -> Column:
    """All contiguous parts of two words and more of a phrase of ``length`` words, itself excluded."""
    return F.array(*(F.slice("words", i, n) for n in range(2, length) for i in range(1, length - n + 2)))


def collocations(df: DataFrame, rules: Collocations = Collocations(), lang: str = "lang", text: str = "text") -> DataFrame:
    """The best-scoring phrases of two to four words of each language.

    Texts are lower-cased (A-Z) and split into pieces at punctuation and line ends,
    pieces into words at blanks.  A phrase of ``min_count`` occurrences or more is cut in
    two where it scores lowest (the first such cut): scale * a / (l + r), rounded
    down, with the counts of the phrase and of both parts.  A phrase is dropped if
    a longer one that holds it occurs ``absorbed_percent`` % as often or more.
    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``; ties go to the more frequent phrase, then to the
    first in byte order.  A null text is empty, a null language is ``und``, repeated
    rows count again, and an empty table gives no rows.
    """
    docs = df.select(F.coalesce(df[lang], F.lit("und")).alias("lang"), df[text].alias("text"))
    words = docs.mapInArrow(returning_memory(_word_counts), "key long, lang string, word string, n long")
    words = stored(words.groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "words")
    phrases = stored(phrase_counts(docs, words, rules.min_count), "phrases")

    longer = phrases.where("size(words) > 2").select("n", F.explode(
        F.when(F.size("words") == 3, _parts(3)).otherwise(_parts(4))).alias("words")).groupBy("words").agg(F.max("n").alias("longer"))
    left = phrases.join(longer, "words", "left").where(
        F.col("longer").isNull() | (F.lit(100) * F.col("longer") < F.lit(rules.absorbed_percent) * F.col("n")))

    counts = phrases.union(words.where(F.col("n") >= rules.min_count).select(F.array("key"), "n"))
    cuts = left.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("head"),
                       F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("tail"))
    cuts = cuts.join(counts.toDF("head", "l"), "head").join(counts.toDF("tail", "r"), "tail")
    score = F.expr(f"CAST(a AS DECIMAL(20, 0)) * {rules.scale} DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("words", "a").agg(
        F.min_by(F.struct("score", "l", "r"), F.struct("score", "k")).alias("cut")).select("words", "a", "cut.*")

    # Only phrases that can be among the best are spelled out; ties at the end stay until then.
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = scored.withColumn("key", F.col("words")[0]).join(words.select("key", "lang"), "key").withColumn(
        "place", F.rank().over(by_score)).where(F.col("place") <= rules.most)
    spelled = best.select("lang", "words", "a", "l", "r", "score", F.posexplode("words").alias("i", "key")).join(
        words.select("key", "word"), "key").groupBy("lang", "words", "a", "l", "r", "score").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("i", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    ranked = spelled.withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.where(F.col("rank") <= rules.most).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
