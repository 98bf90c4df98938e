"""Remove passages that an earlier document already holds, by prefix-free parsing.

A rolling hash triggers phrase boundaries so that every string of the given
length lies in exactly one phrase (extended by what its last strings need), and
equal strings lie in phrases with an equal trigger.  Three steps follow:

1. Parse.  Only the triggers' hashes are exchanged; those seen in one document only
   cannot belong to a repeated string and drop out.
2. Dictionary.  The remaining phrases, equal ones of a block of documents once, go
   to the task of their trigger.  There the distinct phrases form a dictionary whose
   suffix array brings equal strings together; the parse, which lists each phrase's
   documents in order, shows the first document that holds them.
3. Corpus.  The repeated strings' byte ranges return to their documents and are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from spendlens.llm.row_blocks import pack_rows, unpack_rows
from spendlens.llm.text_arrays import U64, Texts, as_texts, mix, returning_memory, text_slices

LENGTH = 50
# Bytes of text in one block, and triggers that a task gathers before it sends them.
BLOCK_BYTES = 16_000_000
TASK_TRIGGERS = 1_000_000
# Bytes of text that are parsed at once; parsing takes about 70 times as much memory.
PARSED_BYTES = 512 * 1024


class Phrases:
    """Phrases of some texts: ``count`` strings start at ``start`` and the bytes after it."""

    def __init__(self, texts: Texts, length: int):
        self.texts, self.length = texts, length
        gram = length // 2 - 1
        data, size = texts.data, len(texts.data)
        left = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - np.arange(size)
        starts = np.flatnonzero(left >= length)
        if not len(starts):
            self.start = self.count = self.doc = self.at = np.empty(0, np.int64)
            self.trigger = np.empty(0, U64)
            return
        at = np.arange(size - gram + 1)
        grams = texts.hashes(at, at + gram)
        low = (grams & U64(0xFFFFFFFF00000000)) | at.astype(U64)
        window, done = length - gram + 1, 1
        while 2 * done <= window:
            low = np.minimum(low[:-done], low[done:])
            done *= 2
        if done < window:
            low = np.minimum(low[:done - window], low[window - done:])
        owner = (low[starts] & U64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(len(starts), bool)
        new[1:] = owner[1:] != owner[:-1]
        first = np.flatnonzero(new)
        self.start = starts[first]
        self.count = np.diff(np.append(first, len(starts)))
        self.at = owner[first]
        self.trigger = grams[self.at]
        self.doc = np.searchsorted(texts.offsets, self.start, side="right") - 1


def trigger_keys(triggers: np.ndarray, buckets: int) -> np.ndarray:
    """What remains of a trigger's hash when triggers are counted: its bucket and upper half."""
    return (triggers >> U64(32)) * U64(buckets) + triggers % U64(buckets)


def _send_triggers(length: int, buckets: int):
    """Rows (bucket, hashes, blocks): the triggers of some documents and the blocks these are in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            triggers, blocks = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            bucket = (triggers % U64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            upper, blocks, bucket = (triggers[order] >> U64(32)).astype(np.uint32), blocks[order], bucket[order]
            at = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
            for low, high in zip(at[:-1], at[1:]):
                yield pa.RecordBatch.from_arrays([
                    pa.array([bucket[low]], pa.int64()), pa.array([upper[low:high].tobytes()]),
                    pa.array([blocks[low:high].tobytes()])], ["bucket", "hashes", "blocks"])

        for batch in batches:
            for rows, texts in text_slices(batch, "text", PARSED_BYTES):
                phrases = Phrases(texts, length)
                block = rows.column(0).to_numpy().astype(np.uint16 if buckets < 65536 else np.uint32)
                once = np.unique(phrases.trigger ^ mix(phrases.doc.astype(U64)), return_index=True)[1]
                once.sort()
                held.append((phrases.trigger[once], block[phrases.doc[once]]))
                size += len(once)
                if size >= TASK_TRIGGERS:
                    yield from flush()
                    held, size = [], 0
        if size:
            yield from flush()
    return run


def _repeated_triggers(buckets: int):
    """Rows (block, key): the triggers of a block that several documents have; rows come sorted by bucket."""
    width = np.uint16 if buckets < 65536 else np.uint32

    def answer(bucket: int, held: list) -> Iterator[pa.RecordBatch]:
        upper = np.concatenate([np.frombuffer(h, np.uint32) for h, _ in held])
        block = np.concatenate([np.frombuffer(b, width) for _, b in held])
        pairs = np.sort(upper.astype(U64) << U64(32) | block.astype(U64))
        same = pairs[1:] >> U64(32) == pairs[:-1] >> U64(32)
        again = np.append(same, False) | np.append(False, same)
        pairs = np.unique(pairs[again])
        for i in range(0, len(pairs), 100_000):
            part = pairs[i:i + 100_000]
            key = (part >> U64(32)) * U64(buckets) + U64(bucket)
            yield pa.RecordBatch.from_arrays([pa.array((part & U64(0xFFFFFFFF)).astype(np.int64)),
                                              pa.array(key.astype(np.int64))], ["block", "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for bucket, hashes, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current and held:
                    yield from answer(current, held)
                    held = []
                current = bucket
                held.append((hashes, blocks))
        if held:
            yield from answer(current, held)
    return run


def _send_phrases(length: int, buckets: int):
    """Phrases of a block with repeated triggers.

    Rows (key, doc, place, phrase): see ``packed_place``; the phrase leaves out its trigger, whose
    whole hash is the key.  What a smaller document of the block holds, and documents that copy a
    smaller one, are settled: these rows have no phrase, and key and place bound the bytes to remove.
    """
    names = ["key", "doc", "place", "phrase"]
    gram = length // 2 - 1

    def run(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        is_copy = wanted.column("is_copy").to_numpy()
        keys, copies = (np.sort(wanted.column("key").to_numpy()[m]) for m in (~is_copy, is_copy))
        out, settled = [], [np.empty((3, 0), np.int64)]
        for batch in unpack_rows(docs):
            for rows, texts in text_slices(batch, "text", PARSED_BYTES):
                ids = rows.column(rows.schema.get_field_index("doc")).to_numpy()
                copy = np.isin(ids, copies)
                size = np.diff(texts.offsets)
                whole = copy & (size >= length)
                settled.append(np.stack([ids[whole], 0 * size[whole], size[whole]]))
                phrases = Phrases(texts, length)
                key = trigger_keys(phrases.trigger, buckets).astype(np.int64)
                place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                use = np.flatnonzero((keys[place] == key) & ~copy[phrases.doc]) if len(keys) else place[:0]
                start, count, doc, at = (x[use] for x in (phrases.start, phrases.count, phrases.doc, phrases.at))
                end = start + count + length - 1
                raw = texts.data.tobytes()
                around = [raw[a:t] + raw[t + gram:b] for a, t, b in zip(start.tolist(), at.tolist(), end.tolist())]
                out.append((phrases.trigger[use].astype(np.int64), ids[doc], start - texts.offsets[doc], count, at - start,
                            texts.hashes(start, end), np.array([*around, None], object)[:-1]))
        key, doc, at, count, left, content, phrase = (
            np.concatenate([o[i] for o in out]) for i in range(7)) if out else [np.empty(0, np.int64)] * 7
        order = np.lexsort((doc, content))
        new = np.append(True, content[order][1:] != content[order][:-1])[:len(order)]
        first = np.empty(len(order), np.int64)
        first[order] = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else 0
        within = doc > first
        order = np.flatnonzero(within)[np.lexsort((at[within], doc[within]))]
        owner, start = doc[order], at[order]
        end = start + count[order] + length - 1
        runs = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (start[1:] > end[:-1]))[:len(order)])
        last = np.append(runs[1:], len(order)) - 1 if len(runs) else runs
        owner, start, end = np.concatenate([*settled, np.stack([owner[runs], start[runs], end[last]])], axis=1)
        columns = ((key, start), (doc, owner), (packed_place(at, count, left), end))
        return pa.table([*(pa.array(np.concatenate([a[~within], b])) for a, b in columns),
                         pa.array([*phrase[~within], *[None] * len(owner)], pa.binary())], names)
    return run


def packed_place(at: np.ndarray, count: np.ndarray, left: np.ndarray) -> np.ndarray:
    """One number for a phrase's first byte in its document, its strings and the bytes before its trigger."""
    return at << 16 | count << 8 | left


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the suffixes with at least ``length`` bytes by as many first bytes, found by doubling prefixes."""
    rank, width, bits = data.astype(U64), 1, 8
    while width < length:
        step = min(width, length - width)
        rank = rank[:-step] << U64(bits) | rank[step:]
        width, bits = width + step, 2 * bits
        if bits == 64:
            order, first = suffix_array(rank)
            rank[order] = np.repeat(np.arange(len(first), dtype=U64), np.diff(np.append(first, len(order))))
            bits = 32
    return rank


def suffix_array(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their ranks, and where each run of equal ones begins."""
    order = np.argsort(rank)
    ranked = rank[order]
    return order, np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(order)])


def _repeated_strings(length: int):
    """Rows (doc, start, end): byte ranges of strings that a smaller document holds.

    Rows come sorted by key and document.  Only phrases of the key at hand that add strings are
    carried from one batch to the next.
    """
    rest = length - (length // 2 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            known = batch.filter(batch.column(3).is_null())
            yield pa.RecordBatch.from_arrays([known.column(i) for i in (1, 0, 2)], ["doc", "start", "end"])
            batch = batch.filter(batch.column(3).is_valid())
            if not batch.num_rows:
                continue
            before = 0
            if carried is not None and carried.column(0)[0] == batch.column(0)[0]:
                before = carried.num_rows
                batch = pa.Table.from_batches([carried, batch]).combine_chunks().to_batches()[0]
            key, doc, place = (batch.column(i).to_numpy() for i in range(3))
            at, count, left = place >> 16, place >> 8 & 255, place & 255
            trigger = np.cumsum(np.append(False, key[1:] != key[:-1]))

            # The parse names phrases in the order of their first documents.
            content = batch.column(3).dictionary_encode().indices.to_numpy().astype(np.int64)
            _, first, phrase = np.unique(content << 32 | trigger << 8 | left, return_index=True, return_inverse=True)
            order = np.argsort(first)
            first, phrase = first[order], np.argsort(order)[phrase]

            # The dictionary's suffix array brings equal strings together: these agree in their trigger, in
            # where it lies and in the bytes around.
            column = batch.column(3).take(pa.array(first))
            offsets = np.frombuffer(column.buffers()[1], np.int32)[:len(column) + 1].astype(np.int64)
            ranks = suffix_ranks(np.frombuffer(column.buffers()[2], np.uint8)[:offsets[-1]], rest)
            n = count[first]
            owner = np.repeat(np.arange(len(n)), n)
            shift = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            named = (trigger[first] << 8 | left[first])[owner] - shift
            order, begin = suffix_array(ranks[offsets[owner] + shift] << U64(32) | named.astype(U64))
            leader = np.minimum.reduceat(order, begin)
            source = np.empty(len(order), np.int64)
            source[order] = np.repeat(owner[leader], np.diff(np.append(begin, len(order))))

            # In a phrase's first document go strings that phrases of smaller documents hold, in later ones all.
            again = np.flatnonzero(doc[first][source] < doc[first][owner])
            cut = np.append(True, (owner[again][1:] != owner[again][:-1]) | (np.diff(again) != 1))[:len(again)]
            begin = np.flatnonzero(cut)
            end = np.append(begin[1:], len(again))[:len(begin)] - 1
            runs, low, high = owner[again[begin]], shift[again[begin]], shift[again[end]] + length
            rows = np.arange(before, len(doc))
            later = doc[rows] > doc[first][phrase[rows]]
            whole, rows = rows[later], rows[~later]
            lowest = np.searchsorted(runs, phrase[rows])
            held = np.searchsorted(runs, phrase[rows], side="right") - lowest
            use = np.repeat(lowest - np.cumsum(held) + held, held) + np.arange(held.sum())
            rows = np.repeat(rows, held)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([doc[whole], doc[rows]])),
                pa.array(np.concatenate([at[whole], at[rows] + low[use]])),
                pa.array(np.concatenate([at[whole] + count[whole] + length - 1, at[rows] + high[use]]))],
                ["doc", "start", "end"])
            adding = first[np.unique(owner[leader])]
            carried = batch.take(pa.array(adding[key[adding] == key[-1]]))
    return run


RESULT = [StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
          StructField("n_spans", LongType()), StructField("kept_bytes", BinaryType())]


def _cut(names: list[str], whole_characters: bool):
    """Remove the ranges from the documents of a block."""
    def run(docs: pa.Table, ranges: pa.Table) -> pa.Table:
        owner, start, end = (ranges.column(c).to_numpy() for c in ("doc", "start", "end"))
        order = np.argsort(owner, kind="stable")
        owner, start, end = owner[order], start[order], end[order]
        out = []
        for batch in unpack_rows(docs):
            for rows, texts in text_slices(batch, "text"):
                ids = rows.column(rows.schema.get_field_index("doc")).fill_null(-(2**63)).to_numpy()
                low, high = np.searchsorted(owner, ids, "left"), np.searchsorted(owner, ids, "right")
                n = high - low
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                base = np.repeat(texts.offsets[:-1], n)
                depth = np.zeros(len(texts.data) + 1, np.int64)
                limit = np.repeat(texts.offsets[1:], n)
                np.add.at(depth, np.minimum(base + start[at], limit), 1)
                np.add.at(depth, np.minimum(base + end[at], limit), -1)
                gone = np.cumsum(depth[:-1]) > 0
                if whole_characters and len(gone):
                    character = np.cumsum((texts.data & 0xC0) != 0x80) - 1
                    gone = np.bincount(character[~gone], minlength=character[-1] + 1)[character] == 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                first = texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]
                begins[first] = gone[first]
                removed, size = texts.totals(gone), np.diff(texts.offsets)
                kept = np.concatenate([[0], np.cumsum(size - removed)]).astype(np.int32)
                binary = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [
                    None, pa.py_buffer(kept), pa.py_buffer(np.ascontiguousarray(texts.data[~gone]))])
                out.append(pa.RecordBatch.from_arrays(
                    [*(rows.column(i) for i in range(2, rows.num_columns - 1)), pa.array(size), pa.array(removed),
                     pa.array(texts.totals(begins)), binary], names))
        return pa.Table.from_batches(out) if out else None
    return run


def remove_repeated_passages(df: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text",
                             whole_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a document with a smaller key.

    Texts count as UTF-8 bytes, a null text as empty; matches never cross
    documents and are judged on the input.  Adds ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_bytes`` (the remaining bytes,
    which can end within a character unless ``whole_characters`` keeps those that
    are not covered in full) to the input columns, replacing columns of
    these names and the text.  Rows that repeat a key do not count as earlier than each other;
    rows without a key keep their text and are nobody's source.
    """
    size = df.select(F.sum(F.octet_length(text)).alias("n")).first().n or 0
    buckets = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES + 1)
    doc = F.col(key).cast("long")
    block = F.pmod(F.xxhash64(doc), F.lit(buckets)).alias("block")
    docs = df.select(block, doc.alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL")

    triggers = docs.select("block", "text").mapInArrow(returning_memory(_send_triggers(length, buckets)),
                                                       "bucket long, hashes binary, blocks binary")
    wanted = triggers.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        returning_memory(_repeated_triggers(buckets)), "block long, key long")
    digests = docs.select("block", "doc", F.md5("text").alias("digest"))
    held = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(held, "digest").where("doc > first").select("block", F.col("doc").alias("key"),
                                                                      F.lit(True).alias("is_copy"))
    wanted = wanted.withColumn("is_copy", F.lit(False)).union(copies)
    phrases = pack_rows(docs).groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        _send_phrases(length, buckets), "key long, doc long, place long, phrase binary")
    ranges = phrases.repartition(F.when(F.col("phrase").isNull(), F.col("doc")).otherwise(F.col("key")))
    ranges = ranges.sortWithinPartitions("key", "doc").mapInArrow(
        returning_memory(_repeated_strings(length)), "doc long, start long, end long")
    ranges = ranges.withColumn("block", F.pmod(F.xxhash64("doc"), F.lit(buckets)))

    added = {text, *(f.name for f in RESULT)}
    kept = [f for f in df.schema.fields if f.name not in added]
    schema = StructType([*kept, *RESULT])
    rows = df.select(block, doc.alias("doc"), *(df[f.name] for f in kept), F.col(text).alias("text"))
    rows = rows.toDF("block", "doc", *(f"c{i}" for i in range(len(kept))), "text")
    return pack_rows(rows).groupBy("block").cogroup(ranges.groupBy("block")).applyInArrow(
        _cut([f.name for f in schema], whole_characters), schema)
