"""Pack tokenized documents into training windows with minimum bin slack.

A document longer than a window is cut into full windows and a remainder.  The
remainders are packed by repeatedly solving a subset-sum problem: a bitset of
reachable fills picks the multiset of remaining lengths that comes closest to
the window's capacity, and the counts found by backtracking are used for as many
windows as the remaining lengths allow.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from spendlens.llm.chunk_table import byte_bpe_chunks, local_file
from spendlens.llm.text_arrays import returning_memory, text_slices

WINDOW_TOKENS = 2048
# Tokens whose remainders are packed together; bounds a task's memory.
POOL_TOKENS = 4_000_000


def closest_fill(lengths: list[int], counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of available lengths, the longest among them, that fills a window best.

    ``lengths`` holds the lengths with a positive count in ascending order.
    """
    longest = lengths[-1]
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for i in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[i]
        left = min(counts[length] - (length == longest), room // length)
        take = 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << (take * length) & mask
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    fill, used = reach.bit_length() - 1, Counter({longest: 1})
    for length, take, before in reversed(steps):
        if not before >> fill & 1:
            used[length] += take
            fill -= take * length
    return dict(used)


def minimum_slack_windows(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Group pieces, given by their lengths, into windows; yields the pieces' indices."""
    waiting = defaultdict(list)
    for i, length in enumerate(lengths.tolist()):
        waiting[length].append(i)
    counts = {length: len(pieces) for length, pieces in waiting.items()}
    order = sorted(counts)
    while order:
        used = closest_fill(order, counts, capacity)
        for _ in range(min(counts[length] // n for length, n in used.items())):
            yield [waiting[length].pop() for length, n in used.items() for _ in range(n)]
            for length, n in used.items():
                counts[length] -= n
        for length in used:
            if not counts[length]:
                del order[bisect_right(order, length) - 1]


class _Pool:
    """Pieces of documents waiting for a window."""

    def __init__(self, capacity: int, task: int):
        self.capacity, self.next_window = capacity, task << 32
        self.pieces: list[tuple] = []
        self.tokens = 0

    def add(self, doc, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self.capacity):
            part = ids[start:start + self.capacity]
            self.pieces.append((doc, start, part, len(ids)))
        self.tokens += len(ids)

    def pack(self, last: bool) -> list[tuple]:
        """Rows of the windows packed; unless it is the last time, windows with slack wait for better company."""
        rows, waiting = [], []
        lengths = np.array([len(p[2]) for p in self.pieces], np.int64)
        for members in minimum_slack_windows(lengths, self.capacity):
            if not last and lengths[members].sum() < self.capacity:
                waiting += [self.pieces[i] for i in members]
                continue
            offset = 0
            for i in members:
                doc, start, part, total = self.pieces[i]
                rows.append((doc, start, len(part), part.tobytes(), total, self.next_window, offset))
                offset += len(part)
            self.next_window += 1
        self.pieces, self.tokens = waiting, sum(len(p[2]) for p in waiting)
        return rows


def pack_documents(df: DataFrame, ranks_file: str, end_id: int, capacity: int = WINDOW_TOKENS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut documents into pieces and place every piece in a window of ``capacity`` tokens.

    Returns one row per piece: the key, ``start`` (the document's ids before the
    piece), ``length``, ``input_ids`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.  Each
    document ends with ``end_id``; a null text counts as empty and gives that id
    alone; repeated rows are packed each.  Every task packs the documents it
    reads, so no text moves; only the last windows of a task keep slack.
    """
    schema = StructType([StructField(key, df.schema[key].dataType)] + [
        StructField(n, BinaryType() if n == "input_ids" else LongType())
        for n in ("start", "length", "input_ids", "doc_tokens", "sequence_id", "offset")])
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def batches_of(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(rows), 2000):
            columns = zip(*rows[i:i + 2000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = byte_bpe_chunks(local_file(ranks_file))
        pool = _Pool(capacity, TaskContext.get().partitionId())
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                ids, offsets = chunks.token_ids(texts)
                docs = rows.column(0).to_pylist()
                for i, doc in enumerate(docs):
                    pool.add(doc, np.append(ids[offsets[i]:offsets[i + 1]], np.uint32(end_id)))
                if pool.tokens >= POOL_TOKENS:
                    yield from batches_of(pool.pack(last=False))
        yield from batches_of(pool.pack(last=True))

    return df.select(df[key], df[text].alias("text")).mapInArrow(returning_memory(run), schema)
