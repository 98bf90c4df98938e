"""Near-duplicate detection with min-max hashing.

Under each permutation of the hash space a document keeps both its smallest and its
largest shingle, so one evaluation gives two values of the signature.  Each agrees
between two documents with a probability equal to their similarity, and the pair
varies less than two independent minima.

1. Bands of the signature put similar documents into common buckets.  Documents with
   equal shingle sets are settled first; one stands for all.
2. Every document is compared in full with the one that it shares most buckets with as
   their first.  This connects most copies.
3. Buckets that still hold unconnected documents are cut into blocks.  Signatures tell
   which documents can have a partner there, and the full sets of these decide.

Two documents at a similarity of 0.8 share no bucket with a probability of about 1e-7,
and are missed by the signatures' estimate with one of less than 1e-9.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from spendlens.llm.components import connected_components, stored
from spendlens.llm.shingle_join import SharedShingles, Similarity, shingle_sets
from spendlens.llm.text_arrays import U64, Texts, list_array, map_texts, mix

# Permutations come in groups; their minima form one band and their maxima another.
GROUPS, BAND_ROWS = 20, 5
VALUES = 2 * GROUPS * BAND_ROWS
_FACTORS = np.random.default_rng(411).integers(0, 2**63, (GROUPS, BAND_ROWS), dtype=U64) * U64(2) + U64(1)
# Standard deviations by which an estimate may fall short of the similarity.
DEVIATIONS = 6
# Most documents, and about the most shingles, in one part of a bucket.
PART_DOCUMENTS, PART_SHINGLES = 2048, 1_500_000

_PRINTS = StructType([StructField("n_shingles", LongType()), StructField("low", LongType()), StructField("high", LongType()),
                      StructField("bands", ArrayType(LongType())), StructField("signature", BinaryType())])


def min_max_signatures(sets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and one byte of every value, a row for each set that is not empty."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    bands, values = np.zeros((len(starts), 2 * GROUPS), U64), np.empty((len(starts), VALUES), np.uint8)
    if not len(starts):
        return bands, values
    place = 0
    for group, factors in enumerate(_FACTORS):
        for factor in factors:
            permuted = sets * factor
            for side, least in enumerate((np.minimum, np.maximum)):
                value = mix(least.reduceat(permuted, starts) ^ U64(side))
                band = 2 * group + side
                bands[:, band] = mix(bands[:, band] * U64(0x9FB21C651E98DF25) + value + U64(band))
                values[:, place] = value >> U64(56)
                place += 1
    return bands, values


def _prints(words: int):
    def compute(texts: Texts) -> list:
        sets, offsets = shingle_sets(texts, words)
        n = np.diff(offsets)
        held = np.concatenate([[0], np.cumsum(n > 0)])
        digests = []
        for salt in (U64(0), U64(0xA24BAED4963EE407)):
            sums = np.zeros(len(n), U64)
            if len(sets):
                sums[n > 0] = np.add.reduceat(mix(sets ^ salt), offsets[:-1][n > 0])
            digests.append(sums.view(np.int64))
        bands, values = min_max_signatures(sets, offsets)
        signatures = pa.BinaryArray.from_buffers(pa.binary(), len(n), [
            None, pa.py_buffer((VALUES * held).astype(np.int32)), pa.py_buffer(values)])
        return [n, *digests, list_array(bands.view(np.int64).ravel(), 2 * GROUPS * held), signatures]
    return compute


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The runs of rows that share their first column; rows come sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for low, high in zip(bounds, bounds[1:]):
            if high > low:
                if held and held[0].column(0)[0].as_py() != keys[low]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def _with_partner(similarity: Similarity):
    """Rows (part, doc, class) of the documents whose signature is close to one of another class in their part."""
    share = similarity.over / similarity.under
    least = VALUES * share - DEVIATIONS * (VALUES * share * (1 - share)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            part, doc, group, size, loose = (rows.column(c).to_numpy(zero_copy_only=False) for c in range(5))
            signs = np.frombuffer(b"".join(rows.column(5).to_pylist()), np.uint8).reshape(len(doc), VALUES)
            close = np.zeros(len(doc), bool)
            for x in np.flatnonzero(loose).tolist():
                fit = (group != group[x]) & similarity.reached(np.minimum(size, size[x]), size + size[x])
                others = np.flatnonzero(fit)
                others = others[(signs[others] == signs[x]).sum(axis=1) >= least]
                close[others] = True
                close[x] |= len(others) > 0
            if close.any():
                yield pa.RecordBatch.from_arrays([pa.array(c[close]) for c in (part, doc, group)], ["part", "doc", "class"])
    return run


def _links_of_parts(similarity: Similarity):
    """Links between documents of different classes in each run of rows (part, doc, class, shingles)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            doc, group = (rows.column(c).to_numpy().copy() for c in (1, 2))
            sets = [np.frombuffer(s, U64) for s in rows.column(3).to_pylist()]
            shared, sizes, links = SharedShingles(sets), np.array([len(s) for s in sets]), []
            for x in range(len(doc)):
                others = x + 1 + np.flatnonzero(group[x + 1:] != group[x])
                others = others[similarity.reached(np.minimum(sizes[others], sizes[x]), sizes[others] + sizes[x])]
                if len(others):
                    common = shared.count(x, others)
                    for y in others[similarity.reached(common, sizes[others] + sizes[x])].tolist():
                        if group[x] != group[y]:
                            links.append((doc[x], doc[y]))
                            group[group == group[y]] = group[x]
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _shingles(words: int):
    def compute(texts: Texts) -> list:
        sets, offsets = shingle_sets(texts, words)
        return [pa.BinaryArray.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer((8 * offsets).astype(np.int32)), pa.py_buffer(sets)])]
    return compute


def _confirmed(similarity: Similarity):
    """Rows (a, b) of the pairs whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = (np.frombuffer(s.as_buffer(), U64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = common and similarity.reached(common, len(x) + len(y))
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(keep)) for c in (0, 1)], ["a", "b"])
    return run


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _remaining_parts(buckets: DataFrame, sizes: DataFrame, classes: DataFrame) -> DataFrame:
    """Cut buckets that hold several classes into parts in which every two documents of different classes meet.

    The largest class of a bucket needs no comparison within itself, so only the
    others are dealt against all.
    """
    members = buckets.join(classes, buckets["doc"] == classes["node"], "left").select(
        "key", "doc", F.coalesce("component", "doc").alias("class"))
    apart = members.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    members = stored(members.join(apart.select("key"), "key").join(sizes, "doc"), "apart")
    parts = F.greatest(F.ceil(F.count("*") / PART_DOCUMENTS), F.ceil(F.sum("n_shingles") / PART_SHINGLES))
    classes = members.groupBy("key", "class").agg(F.count("*").alias("n"))
    main = classes.groupBy("key").agg(F.max_by("class", F.struct("n", "class")).alias("main"))
    members = members.join(main, "key").withColumn("loose", F.col("class") != F.col("main"))
    members = members.join(members.groupBy("key").agg(parts.alias("parts")), "key").join(
        members.where("loose").groupBy("key").agg(parts.alias("loose_parts")), "key")
    place = F.pmod(F.xxhash64("doc"), "parts")
    whole = members.select("*", place.alias("i"), F.explode(_numbers("loose_parts")).alias("j"))
    loose = members.where("loose").select("*", F.explode(_numbers("parts")).alias("i"),
                                          F.pmod(F.xxhash64("doc"), "loose_parts").alias("j"))
    return whole.union(loose).select(F.xxhash64("key", "i", "j").alias("part"), "doc", "class", "n_shingles",
                                     "loose").distinct()


def near_duplicates(df: DataFrame, similarity: Similarity = Similarity(), key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Find the documents connected by links of similar shingle sets, and keep the first of each group.

    Returns a row per input row with the key, ``n_shingles`` (the size of its set),
    ``component_id`` (the smallest key reachable by links, its own included) and
    ``kept`` (whether that is its own).  Words are lower-cased (A-Z) and end at white
    space.  A text without words, or null, has an empty set and links with nothing;
    fewer words than a shingle form one shingle; rows that repeat a key count as one
    document; rows without a key link with nothing, have no component and are kept.
    """
    docs = df.select(df[key].cast("long").alias("doc"), df[text].alias("text"))
    prints = map_texts(docs, lambda: _prints(similarity.words), "print", _PRINTS)
    prints = stored(prints.select("doc", "print.*"), "prints")
    sized = prints.where("n_shingles > 0 AND doc IS NOT NULL")

    # The first of equal sets stands for all.
    firsts = stored(sized.groupBy("n_shingles", "low", "high").agg(F.min("doc").alias("first")), "firsts")
    owned = sized.join(firsts, ["n_shingles", "low", "high"])
    links = stored(owned.where("doc <> first").select(F.col("doc").alias("a"), F.col("first").alias("b")).distinct(), "links")
    single = stored(owned.where("doc = first").select("doc", "n_shingles", "bands", "signature").distinct(), "single")

    keys = single.select("doc", F.explode("bands").alias("key"))
    heads = keys.groupBy("key").agg(F.min("doc").alias("head"), F.max("doc").alias("last")).where("head <> last")
    buckets = stored(keys.join(heads.select("key", "head"), "key"), "buckets")

    # Every document meets the one that heads most of its buckets; texts move once to become sets.
    shares = buckets.where("doc <> head").groupBy("doc", "head").agg(F.count("*").alias("n"))
    nearest = stored(shares.groupBy("doc").agg(F.max_by("head", F.struct("n", -F.col("head"))).alias("head")), "nearest")
    alone = buckets.select("head").distinct().join(nearest.select("doc"), F.col("head") == F.col("doc"), "left_anti")
    nearest = nearest.union(alone.select("head", F.lit(None).cast("long")))
    sets = map_texts(docs.where("doc IS NOT NULL").join(nearest, "doc"), lambda: _shingles(similarity.words), "sets",
                     StructType([StructField("shingles", BinaryType())]))
    sets = stored(sets.select("doc", "head", "sets.shingles"), "sets")
    heads = sets.join(nearest.select("head").distinct(), F.col("doc") == nearest["head"], "left_semi")
    pairs = sets.join(heads.select(F.col("doc").alias("head"), F.col("shingles").alias("other")), "head").select(
        "doc", "head", "shingles", "other")
    links = links.union(stored(pairs.mapInArrow(_confirmed(similarity), "a long, b long"), "links"))

    # What is still apart in a bucket meets in parts, by signature first and then in full.
    parts = _remaining_parts(buckets, single.select("doc", "n_shingles"), connected_components(links))
    rows = parts.join(single.select("doc", "signature"), "doc").select(
        "part", "doc", "class", "n_shingles", "loose", "signature")
    close = stored(rows.repartition("part").sortWithinPartitions("part").mapInArrow(
        _with_partner(similarity), "part long, doc long, class long"), "close")
    rows = close.join(sets, "doc").select("part", "doc", "class", "shingles")
    more = rows.repartition("part").sortWithinPartitions("part").mapInArrow(_links_of_parts(similarity), "a long, b long")

    found = connected_components(links.union(more))
    component = F.coalesce("component", "doc")
    return prints.select("doc", "n_shingles").join(found, F.col("doc") == F.col("node"), "left").select(
        F.col("doc").alias(key), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"))
