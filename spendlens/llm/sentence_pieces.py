"""Encode documents with a SentencePiece model and decode the ids again.

Pieces of the model cannot cross a word marker that follows another character, so
each distinct marked word is segmented once and the ids are joined by position.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from spendlens.llm.chunk_table import DistinctChunks, flattened, local_file
from spendlens.llm.text_arrays import Texts, map_texts

RESULT = StructType([StructField("n_tokens", LongType()), StructField("ids", BinaryType()),
                     StructField("decoded", StringType())])


def with_ends(ids: np.ndarray, offsets: np.ndarray, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the begin and end ids around every document's ids."""
    n = len(offsets) - 1
    out = np.empty(len(ids) + 2 * n, np.uint32)
    at = offsets + 2 * np.arange(n + 1)
    inner = np.ones(len(out), bool)
    inner[at[:-1]] = inner[at[1:] - 1] = False
    out[inner] = ids
    out[at[:-1]], out[at[1:] - 1] = begin, end
    return out, at


@lru_cache(maxsize=2)
def _codec(model_file: str):
    """The task's side of the job; it lives as long as the Python worker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=local_file(model_file))
    for i in range(model.get_piece_size()):
        if "▁" in model.id_to_piece(i).lstrip("▁"):
            raise ValueError(f"piece {i} crosses a word marker; words cannot be segmented apart")
    # A word's own leading marker is the one that encoding puts before every text.
    chunks = DistinctChunks(lambda words: flattened(model.encode(words, num_threads=1)))

    def run(texts: Texts) -> list:
        ids, offsets = with_ends(*chunks.token_ids(texts), model.bos_id(), model.eos_id())
        decoded = [model.decode(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])]
        packed = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
        return [np.diff(offsets), packed, decoded]

    return run


def encode_and_decode(df: DataFrame, model_file: str, text: str = "text", result: str = "pieces") -> DataFrame:
    """Add a struct column with each text's ids (little-endian unsigned 32-bit) and their decoded text.

    Ids begin and end with the model's begin and end ids; a null text counts as
    empty and gives only these two.  All rows and columns stay; a column already
    named ``result`` is replaced.
    """
    return map_texts(df, lambda: _codec(model_file), result, RESULT, text)
