"""Batches of UTF-8 texts as NumPy arrays: words, lines and span hashes.

``map_texts`` feeds a DataFrame's text column through a function in slices of a
few megabytes, so memory stays bounded however many rows an Arrow batch holds;
only a single longer text makes a larger slice.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2 * 1024 * 1024

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=U64)

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def returning_memory(run: Callable) -> Callable:
    """Let a task's function give the memory that it freed back to the system when it ends.

    Python workers outlive their tasks, and what they hold on to is missing elsewhere on the executor.
    """
    @wraps(run)
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return wrapped


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, U64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, U64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


@dataclass
class Spans:
    """Byte ranges in document order; ``offsets[i]:offsets[i + 1]`` are document i's."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class Texts:
    """The bytes of consecutive texts and where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> str:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes().decode("utf-8", "replace")

    def lowered(self) -> Texts:
        return Texts(LOWER[self.data], self.offsets)

    def totals(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        sums = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return np.diff(sums[self.offsets])

    @cached_property
    def words(self) -> Spans:
        """Maximal runs of bytes that are not ASCII white space."""
        filled = ~SPACE[self.data]
        starts, ends = filled.copy(), filled.copy()
        starts[1:] &= ~filled[:-1]
        ends[:-1] &= ~filled[1:]
        held = self.offsets[:-1] < self.offsets[1:]
        first, last = self.offsets[:-1][held], self.offsets[1:][held] - 1
        starts[first] = filled[first]
        ends[last] = filled[last]
        begin = np.flatnonzero(starts)
        return Spans(begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, self.offsets))

    @cached_property
    def lines(self) -> Spans:
        """What splitting at line feeds gives; an empty text is one empty line."""
        feeds = np.flatnonzero(self.data == 10)
        of_doc = np.searchsorted(feeds, self.offsets)
        offsets = of_doc + np.arange(len(self.offsets))
        starts, ends = np.empty(offsets[-1], np.int64), np.empty(offsets[-1], np.int64)
        is_first = np.zeros(offsets[-1], bool)
        is_first[offsets[:-1]] = True
        starts[is_first], starts[~is_first] = self.offsets[:-1], feeds + 1
        is_last = np.zeros(offsets[-1], bool)
        is_last[offsets[1:] - 1] = True
        ends[is_last], ends[~is_last] = self.offsets[1:], feeds
        return Spans(starts, ends, offsets)

    @cached_property
    def _prefix(self) -> np.ndarray:
        up, _ = _Powers.of(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, U64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:len(self.data)], out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes give equal hashes in every slice."""
        _, down = _Powers.of(len(self.data) + 1)
        value = (self._prefix[ends] - self._prefix[starts]) * down[starts]
        return mix(value + (ends - starts).astype(U64) * U64(0xD6E8FEB86659FD93))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a document, and the documents' offsets into them.

    A document with fewer words gives its whole sequence as one shingle, one
    without words gives none.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(n)])
    if not len(words):
        return words, out
    whole = np.arange(out[-1]) - np.repeat(out[:-1] - offsets[:-1], n)
    padded = np.concatenate([words, np.zeros(size, U64)])
    width = np.repeat(np.minimum(counts, size), n)
    value = np.zeros(out[-1], U64)
    for k in range(size):
        part = padded[whole + k]
        if (counts[counts > 0] < size).any():
            part = np.where(k < width, part, U64(k + 1))
        value = mix(value * U64(0x9FB21C651E98DF25) + part)
    return value, out


def distinct_per_document(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's values sorted without repeats, and the new offsets."""
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    values = values.copy()
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[low:high].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    return values[new], np.concatenate([[0], np.cumsum(np.bincount(doc[new], minlength=len(offsets) - 1))]).astype(np.int64)


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string column over concatenated UTF-8 bytes."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)),
                                       pa.py_buffer(np.ascontiguousarray(data)))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column over concatenated values."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def as_texts(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; a null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def text_slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text (one row at least)."""
    whole = as_texts(batch.column(batch.schema.get_field_index(text)))
    row = 0
    while row < len(whole):
        end = int(np.searchsorted(whole.offsets, whole.offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), len(whole))
        low, high = whole.offsets[row], whole.offsets[end]
        yield batch.slice(row, end - row), Texts(whole.data[low:high], whole.offsets[row:end + 1] - low)
        row = end


def map_texts(df: DataFrame, compute: Callable[[], Callable[[Texts], list]], result: str, schema: StructType,
              text: str = "text") -> DataFrame:
    """Add a struct column computed from whole texts; no row moves between tasks.

    ``compute`` is called once per task and returns the function that turns
    ``Texts`` into one array per field of ``schema``.  All input columns are
    kept; one already named ``result`` is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kept = [f for f in df.schema.fields if f.name != result or f.name == text]
    types = [to_arrow_type(f.dataType) for f in schema.fields]
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            for rows, texts in text_slices(batch, text):
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, t)
                          for x, t in zip(function(texts), types, strict=True)]
                columns = [rows.column(rows.schema.get_field_index(f.name)) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.StructArray.from_arrays(arrays, names)],
                                                 [*(f.name for f in kept), result])

    return df.mapInArrow(returning_memory(run), StructType([*kept, StructField(result, schema)]))
