"""Move whole rows in compressed blocks, so that texts take little room in a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlens.llm.text_arrays import returning_memory

# Rows that a task gathers before it packs them by block.
GATHERED_BYTES = 24_000_000


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack rows by their first column, ``block``: one row for those of a task that share it."""
    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        block = rows.column(0).to_numpy()
        order = np.argsort(block, kind="stable")
        rows, block = rows.take(pa.array(order)), block[order]
        bounds = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))) as stream:
                for batch in rows.slice(low, high - low).combine_chunks().to_batches():
                    stream.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array(block[low:low + 1]), pa.array([out.getvalue().to_pybytes()])],
                                             ["block", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= GATHERED_BYTES:
                yield from packed(held)
                held, size = [], 0
        if held:
            yield from packed(held)

    return df.mapInArrow(returning_memory(run), "block long, rows binary")


def unpack_rows(blocks: pa.Table) -> Iterator[pa.RecordBatch]:
    """The rows that ``pack_rows`` put into a group's blocks."""
    for part in blocks.column("rows"):
        with pa.ipc.open_stream(part.as_buffer()) as stream:
            yield from stream
