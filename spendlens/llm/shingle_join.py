"""Similarity join of documents on word shingles, with signature trees.

Two documents link when the Jaccard similarity of their shingle sets reaches the
threshold.  Three steps find every link's component without comparing all pairs:

1. Segments.  Hash ranges cut every set into so many segments that linked sets share one
   that is equal in both.  Documents with an equal segment are candidates; a group
   is one document and all those for which it is the first to share a segment.
2. Signature trees.  Within a group, the nodes of a tree hold the OR of their sets'
   bitmaps and their range of sizes.  A dual traversal drops pairs of nodes whose
   largest possible overlap is too small, or which are already connected, and
   compares the remaining sets exactly.
3. Components of the links found.  Every document first meets one group only, which
   connects most copies; groups with members that are still apart then meet whole.
   A large group is spread over several trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from spendlens.llm.components import connected_components, stored
from spendlens.llm.row_blocks import pack_rows, unpack_rows
from spendlens.llm.text_arrays import U64, Texts, distinct_per_document, map_texts, mix, returning_memory, shingle_hashes, text_slices

# Most shingles in one tree, beyond which a group is spread over several.
TREE_SHINGLES = 1_500_000
FANOUT = 8
# Equal segments that a pair at the threshold has on average; the chance of none is below exp(-EQUAL_SEGMENTS).
EQUAL_SEGMENTS = 25
# Shingles of the documents that are read together when sets are gathered for the trees.
BLOCK_SHINGLES = 2_500_000


@dataclass(frozen=True)
class Similarity:
    """Shingle size and the least Jaccard similarity, as a fraction."""

    words: int = 5
    over: int = 4
    under: int = 5

    def reached(self, common, total):
        """Whether ``common`` shared shingles out of ``total`` in both sets' sizes added up suffice."""
        return common * (self.over + self.under) >= self.over * total


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingle hashes, sorted, of its lower-cased words; and the offsets."""
    lowered = texts.lowered()
    spans = lowered.words
    shingles, offsets = shingle_hashes(lowered.hashes(spans.starts, spans.ends), spans.offsets, words)
    return distinct_per_document(shingles, offsets)


def _likely_segments(differ: int, common: int) -> int:
    """The fewest segments of which EQUAL_SEGMENTS hold common hashes and no differing one, on average."""
    low, high = 1, EQUAL_SEGMENTS + 2 * differ + 1
    while low < high:
        n = (low + high) // 2
        if n * (exp(-differ / n) - exp(-(differ + common) / n)) >= EQUAL_SEGMENTS:
            high = n
        else:
            low = n + 1
    return low


@lru_cache(maxsize=4)
def size_bands(similarity: Similarity, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each band of set sizes starts, and its segments and allowed empty segments.

    Linked sets lie in the same band or in neighbouring ones.  A band's numbers
    hold for pairs whose smaller set is in it.  Sets too small to fill their
    segments have 0 of them; they share one of their lowest hashes instead.
    """
    over, under = similarity.over, similarity.under
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * under // over + 1))
    starts.append(max(starts[-1] + 1, (starts[-1] - 1) * under // over + 1))
    segments, empty = [], []
    for low, high, after in zip(starts, starts[1:], starts[2:]):
        both = high - 1 + min((high - 1) * under // over, after - 1)
        differ = (under - over) * both // (under + over)
        # As many empty segments as leave few sets with more, in standard deviations of their number.
        for deviations, spare in ((d, n) for d in (5, 4, 3, 2) for n in range(differ + 1)):
            mean = (differ + 1 + spare) * exp(-low / (differ + 1 + spare))
            if not differ or spare >= mean + deviations * sqrt(mean):
                count = differ + 1 + spare
                break
        else:
            count = 0
        # Differences often fall into the same segment, so large sets need fewer segments than differences.
        likely = _likely_segments(differ, 2 * low * over // (under + over))
        if likely < count:
            count = spare = likely
        segments.append(count)
        empty.append(spare)
    return np.array(starts), np.array(segments), np.array(empty)


def segment_keys(sets: np.ndarray, offsets: np.ndarray,
                 similarity: Similarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of which linked sets share one at least, each key's document, and whether its set is above the key's band."""
    sizes = np.diff(offsets)
    if not len(sets):
        return np.empty(0, U64), np.empty(0, np.int64), np.empty(0, np.int64)
    starts, segments, spare = size_bands(similarity, 1 << int(sizes.max()).bit_length())
    doc = np.repeat(np.arange(len(sizes)), sizes)
    own = np.searchsorted(starts, sizes, side="right") - 1
    scrambled = mix(sets)
    keys, docs, above = [], [], []
    for band, is_above in ((own, 0), (own - 1, 1)):
        used = (band >= 0) & (sizes > 0)
        at = np.maximum(band, 0)
        here = (used & (segments[at] > 0))[doc]
        of, values = doc[here], sets[here]
        segment = ((values >> U64(32)) * segments[at][of].astype(U64)) >> U64(32)
        new = np.ones(len(of), bool)
        new[1:] = (of[1:] != of[:-1]) | (segment[1:] != segment[:-1])
        first = np.flatnonzero(new)
        if len(first):
            place = mix(at[of[first]].astype(U64) * U64(1 << 32) + segment[first])
            keys.append(mix(np.add.reduceat(scrambled[here], first) ^ place))
            docs.append(of[first])
            above.append(np.full(len(first), is_above))
        # Two sets with more empty segments than allowed for may share only those; their lowest hashes then meet.
        scattered = used & (segments[at] - np.bincount(of[first], minlength=len(sizes)) > spare[at])
        scattered |= used & (segments[at] == 0)
        lowest = sizes + 1 + -similarity.over * sizes // similarity.under
        few = np.flatnonzero(scattered[doc] & (np.arange(len(sets)) < (offsets[:-1] + lowest)[doc]))
        keys.append(mix(sets[few] ^ mix(at[doc[few]].astype(U64))))
        docs.append(doc[few])
        above.append(np.full(len(few), is_above))
    return np.concatenate(keys), np.concatenate(docs), np.concatenate(above)


def _without_copies(sets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Empty the sets that equal an earlier one; and each document's first equal."""
    first, low = {}, np.arange(len(offsets) - 1)
    for i in np.flatnonzero(np.diff(offsets)).tolist():
        low[i] = first.setdefault(sets[offsets[i]:offsets[i + 1]].tobytes(), i)
    sizes = np.where(low == np.arange(len(low)), np.diff(offsets), 0)
    return sets[np.repeat(sizes > 0, np.diff(offsets))], np.concatenate([[0], np.cumsum(sizes)]), low


def _keys_of_batches(similarity: Similarity):
    """Rows (key, doc, link): a segment key of a document, or a link to another one with the same set.

    Documents are numbered 2 * doc + 1 where their set is larger than those of the key's band.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                ids = rows.column(0).to_numpy()
                sets, offsets, low = _without_copies(*shingle_sets(texts, similarity.words))
                keys, docs, above = segment_keys(sets, offsets, similarity)
                copies = np.flatnonzero(ids[low] != ids)
                key = np.concatenate([keys, mix(ids[copies].astype(U64))]).view(np.int64)
                doc = np.concatenate([2 * ids[docs] + above, 2 * ids[copies]])
                link = pa.array(np.concatenate([np.zeros(len(keys), np.int64), 2 * ids[low[copies]]]), pa.int64(),
                                mask=np.arange(len(key)) < len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc), link], ["key", "doc", "link"])
    return run


class SignatureTree:
    """Sets under nodes that hold OR-combined bitmaps, size ranges and hash-collision counts."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        width = 1 << max(8, int(4 * sizes.max() - 1).bit_length())
        bits = np.zeros((len(sets), width // 64), U64)
        for row, values in zip(bits, sets):
            at = mix(values) % U64(width)
            np.bitwise_or.at(row, (at >> U64(6)).astype(np.int64), U64(1) << (at & U64(63)))
        collisions = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        # Bitmaps lie in columns: overlaps with many nodes then add up row by row.
        self.levels = [(np.ascontiguousarray(bits.T), sizes, sizes, collisions)]
        while len(self.levels[-1][1]) > 1:
            bits, low, high, collisions = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at, axis=1), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(collisions, at)))

    def may_link(self, level: int, x: int, others: np.ndarray, similarity: Similarity) -> np.ndarray:
        """Those of the other nodes whose sets could overlap enough with a set under node x."""
        bits, low, high, collisions = self.levels[level]
        most = np.bitwise_count(bits[:, others] & bits[:, x, None]).sum(axis=0, dtype=np.int64)
        most += np.minimum(collisions[x], collisions[others])
        most = np.minimum(most, np.minimum(high[x], high[others]))
        return others[similarity.reached(most, low[x] + low[others])]


class SharedShingles:
    """Counts the shingles that one set shares with many others."""

    def __init__(self, sets: list[np.ndarray]):
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        values, self.numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(values), bool)

    def count(self, x: int, others: np.ndarray) -> np.ndarray:
        own = self.numbers[self.offsets[x]:self.offsets[x + 1]]
        sizes = self.offsets[others + 1] - self.offsets[others]
        starts = np.cumsum(sizes) - sizes
        self.marked[own] = True
        shared = self.marked[self.numbers[np.arange(sizes.sum()) + np.repeat(self.offsets[others] - starts, sizes)]]
        self.marked[own] = False
        return np.add.reduceat(shared, starts, dtype=np.int64)


def tree_links(sets: list[np.ndarray], group: np.ndarray, similarity: Similarity) -> list[tuple[int, int]]:
    """Links that connect all sets that are connected by links; ``group`` tells which already are."""
    if len(sets) < 2:
        return []
    tree, shared, group, found = SignatureTree(sets), SharedShingles(sets), group.copy(), []
    sizes = np.diff(shared.offsets)

    def compare(x: int, others: np.ndarray) -> None:
        common = shared.count(x, others)
        for y in others[similarity.reached(common, sizes[x] + sizes[others])].tolist():
            if group[x] != group[y]:
                found.append((x, y))
                group[group == group[y]] = group[x]

    def visit(level: int, x: int, others: np.ndarray) -> None:
        """Pair what lies under node x with what lies under the others, none of which comes before x."""
        below = len(tree.levels[level - 1][1])
        others = (others[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        others = others[others < below]
        for i in range(x * FANOUT, min((x + 1) * FANOUT, below)):
            if level > 1:
                visit(level - 1, i, np.append(i, tree.may_link(level - 1, i, others[others > i], similarity)))
                continue
            left = others[(others > i) & (group[others] != group[i])]
            left = tree.may_link(0, i, left, similarity) if len(left) else left
            if len(left):
                compare(i, left)

    visit(len(tree.levels) - 1, 0, np.zeros(1, np.int64))
    return found


def _links_of_groups(similarity: Similarity):
    """Links within each run of rows that share ``tree``; rows come sorted by it."""
    def links(docs: np.ndarray, group: np.ndarray, packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Copies need no comparison: the first of equal sets stands for all.
        first, low = {}, np.arange(len(docs))
        for i, value in enumerate(packed):
            low[i] = first.setdefault(value, i)
        alone = np.flatnonzero(low == np.arange(len(docs)))
        sets = [np.frombuffer(packed[i], U64) for i in alone]
        order = sorted(range(len(alone)), key=lambda i: (sets[i][0], len(sets[i])))
        pairs = tree_links([sets[i] for i in order], group[alone[order]], similarity)
        at = alone[order]
        copies = np.flatnonzero(low != np.arange(len(docs)))
        a = np.concatenate([docs[at[[p[0] for p in pairs]]] if pairs else docs[:0], docs[copies]])
        b = np.concatenate([docs[at[[p[1] for p in pairs]]] if pairs else docs[:0], docs[low[copies]]])
        return a, b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, held = None, []

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                docs, group = (np.concatenate([h[i] for h in held]) for i in (0, 1))
                a, b = links(docs, group, [v for h in held for v in h[2]])
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            trees = batch.column(0).to_numpy()
            bounds = [0, *(np.flatnonzero(trees[1:] != trees[:-1]) + 1).tolist(), len(trees)]
            for low, high in zip(bounds, bounds[1:]):
                if high > low and trees[low] != tree:
                    yield from flush()
                    tree, held = trees[low], []
                if high > low:
                    part = batch.slice(low, high - low)
                    held.append((part.column(1).to_numpy(), part.column(2).to_numpy(), part.column(3).to_pylist()))
        yield from flush()
    return run


def _sets_of_members(words: int):
    """Rows (tree, doc, group, shingles) for a block's documents that are members of a tree."""
    def run(docs: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        node = members.column("node").to_numpy()
        out = [pa.table([pa.array([], t) for t in (*[pa.int64()] * 3, pa.binary())],
                        ["tree", "doc", "group", "shingles"])]
        for batch in unpack_rows(docs):
            ids = batch.column(batch.schema.get_field_index("doc")).to_numpy()
            for rows, texts in text_slices(batch.filter(pa.array(np.isin(ids, node))), "text"):
                ids = rows.column(rows.schema.get_field_index("doc")).to_numpy()
                values, offsets = shingle_sets(texts, words)
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [
                    None, pa.py_buffer((8 * offsets).astype(np.int32)), pa.py_buffer(values)])
                low, high = np.searchsorted(node, ids, "left"), np.searchsorted(node, ids, "right")
                row = np.repeat(np.arange(len(ids)), high - low)
                at = np.arange(len(row)) - np.repeat(np.cumsum(high - low) - high, high - low)
                own = members.take(pa.array(at))
                part = pa.table([own.column("tree"), own.column("node"), own.column("group"),
                                 packed.take(pa.array(row))], out[0].column_names)
                out.append(part.filter(pa.array(np.diff(offsets)[row] > 0)))
        return pa.concat_tables(out)
    return run


def _verified(texts: DataFrame, members: DataFrame, blocks: int, similarity: Similarity) -> DataFrame:
    """Links within each tree; ``members`` has node, tree and group (what is connected already)."""
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)))
    rows = texts.groupBy("block").cogroup(members.groupBy("block")).applyInArrow(
        _sets_of_members(similarity.words), "tree long, doc long, group long, shingles binary")
    rows = rows.repartition("tree").sortWithinPartitions("tree", "doc")
    return rows.mapInArrow(returning_memory(_links_of_groups(similarity)), "a long, b long")


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _all_links(docs: DataFrame, sizes: DataFrame, candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Links that connect what is connected, from candidates (node, first) that share a segment."""
    shingles = sizes.select(F.sum("n_shingles").alias("n")).first().n or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), shingles // BLOCK_SHINGLES + 1)
    texts = stored(pack_rows(docs.select(F.pmod(F.xxhash64("doc"), F.lit(blocks)).alias("block"), "doc", "text")), "texts")
    heads = candidates.select(F.col("first").alias("node"), "first").distinct()
    members = stored(candidates.union(heads).join(sizes, F.col("node") == F.col("doc")).select(
        "node", "first", "n_shingles"), "members")
    trees = F.ceil(F.sum("n_shingles") / TREE_SHINGLES).alias("trees")
    place = F.pmod(F.xxhash64("node"), "trees")

    # Every document meets the smallest one that it shares a segment with, and the others that do.
    nearest = members.groupBy("node").agg(F.min("first").alias("first"), F.max("n_shingles").alias("n_shingles"))
    nearest = nearest.where("node <> first")
    used = nearest.select("first").distinct()
    nearest = nearest.union(members.where("node = first").join(used, "first", "left_semi").select(nearest.columns))
    nearest = stored(nearest.join(nearest.groupBy("first").agg(trees), "first"), "nearest")
    spread = F.explode(F.when(F.col("node") == F.col("first"), _numbers("trees")).otherwise(F.array(place)))
    links = stored(_verified(texts, nearest.select("node", "first", spread.alias("part")).select(
        "node", F.xxhash64("first", "part").alias("tree"), F.col("node").alias("group")), blocks, similarity), "links")

    # Groups that have not met whole, and whose members are not all connected, meet now.
    classes = connected_components(links).select("node", F.col("component").alias("class"))
    members = members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    members = stored(members, "classes")
    met = nearest.groupBy("first").agg(F.count("*").alias("met"), F.max("trees").alias("parts"))
    apart = members.groupBy("first").agg(F.count("*").alias("n"), trees, F.min("class").alias("low"),
                                         F.max("class").alias("high")).where("low <> high")
    apart = apart.join(met, "first", "left").where("parts IS NULL OR parts > 1 OR met < n").select("first", "trees")
    members = stored(members.join(apart, "first"), "apart")
    # Members outside the largest class of a group meet the whole group.
    count = members.groupBy("first", "class").agg(F.count("*").alias("n"))
    main = count.groupBy("first").agg(F.max_by("class", F.struct("n", "class")).alias("main"))
    members = members.join(main, "first").withColumn("loose", F.col("class") != F.col("main"))
    loose = members.where("loose").groupBy("first").agg(
        F.ceil(F.sum("n_shingles") / TREE_SHINGLES).alias("loose_trees"))
    members = members.join(loose, "first")
    whole = members.select("node", "first", "class", place.alias("i"), F.explode(_numbers("loose_trees")).alias("j"))
    loose = members.where("loose").select("node", "first", "class", F.explode(_numbers("trees")).alias("i"),
                                          F.pmod(F.xxhash64("node"), "loose_trees").alias("j"))
    second = whole.union(loose).distinct()
    return links.union(_verified(texts, second.select(
        "node", F.xxhash64("first", "i", "j").alias("tree"), F.col("class").alias("group")), blocks, similarity))


def similar_documents(df: DataFrame, similarity: Similarity = Similarity(), key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Find the documents connected by links of similar shingle sets.

    Returns a row per input row with the key, ``n_shingles`` (the size of its
    set) and ``component_id`` (the smallest key reachable by links, its own
    included).  The key is a long below 2**62.  A text without words, or null, has an empty
    set and links with nothing; fewer words than a shingle form one shingle;
    rows that repeat a key count as one document; rows without a key link with
    nothing and have no component.
    """
    docs = df.select(df[key].cast("long").alias("doc"), df[text].alias("text"))

    def size(texts: Texts) -> list:
        return [np.diff(shingle_sets(texts, similarity.words)[1])]

    sizes = map_texts(docs, lambda: size, "size", StructType([StructField("n_shingles", LongType())]))
    sizes = stored(sizes.select("doc", "size.n_shingles"), "sizes")
    docs = docs.where("doc IS NOT NULL")
    keys = docs.mapInArrow(returning_memory(_keys_of_batches(similarity)), "key long, doc long, link long")
    # A key whose sets are all above its band says nothing new: they share one of their own band too.
    pairs = keys.selectExpr("doc", "coalesce(link, first(doc) OVER (PARTITION BY key ORDER BY doc & 1, doc)) AS first")
    candidates = pairs.where("first & 1 = 0").selectExpr("shiftright(doc, 1) AS node", "shiftright(first, 1) AS first")
    links = _all_links(docs, sizes.groupBy("doc").agg(F.max("n_shingles").alias("n_shingles")),
                       stored(candidates.where("node <> first").distinct(), "candidates"), similarity)
    found = connected_components(links)
    return sizes.join(found, sizes["doc"] == found["node"], "left").select(
        F.col("doc").alias(key), "n_shingles", F.coalesce("component", "doc").alias("component_id"))
