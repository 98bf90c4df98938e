"""Tokenize each distinct word of a corpus slice once and join the ids back by position.

Pieces of the supported tokenizers never cross a single space between two other
characters, so texts are cut there, each distinct chunk is encoded once per task,
and a document's ids are its chunks' ids in order.
"""

from __future__ import annotations

import base64
import re
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

from spendlens.llm.text_arrays import U64, Texts

# How byte-level BPE splits a text before merging bytes.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as that pattern knows it, in runs that its regular expression engine cannot take whole.
_LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")
# First bytes of the UTF-8 characters among which all wide white space and word markers lie.
_WIDE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_LETTER, _PUNCTUATION = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[list(string.ascii_letters.encode())] = True
_PUNCTUATION[list(string.punctuation.replace("'", "").encode())] = True


def cuts(texts: Texts, byte_bpe: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which texts can be cut, and each document's offsets into them.

    These are single spaces; for byte-level BPE, which splits letters from
    punctuation first, also single line feeds and the punctuation behind a letter.
    """
    data = texts.data
    if not len(data):
        return np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    # Bytes that are white space or may be part of a wide white-space character.
    near_space = data <= 32
    wide = np.zeros(256, bool)
    wide[list(_WIDE_LEADS)] = True
    leads = np.flatnonzero(wide[data])
    for k in range(3):
        near_space[np.minimum(leads + k, len(data) - 1)] = True
    cut = np.zeros(len(data), bool)
    single = (data == 32) | (data == 10) if byte_bpe else data == 32
    cut[1:-1] = single[1:-1] & ~near_space[:-2] & ~near_space[2:]
    if byte_bpe:
        cut[1:] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    ends = texts.offsets[1:][texts.offsets[1:] > texts.offsets[:-1]]
    cut[ends[:-1]] = False
    ends = ends[data[ends - 1] <= 32]
    cut[ends - 1] = False
    at = np.flatnonzero(cut)
    return at, np.searchsorted(at, texts.offsets)


class DistinctChunks:
    """Token ids of the chunks seen so far in a task, by chunk hash.

    Memory is bounded: beyond ``most`` chunks the table starts anew, which only
    costs encoding some chunks again.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], byte_bpe: bool = False,
                 most: int = 2_000_000):
        """``encode`` returns the words' ids in order and each word's number of ids.

        Byte-level BPE keeps a space with the word behind it; other chunks leave it out.
        """
        self.encode, self.byte_bpe, self.most = encode, byte_bpe, most
        self._clear()

    def _clear(self) -> None:
        self.keys, self.first, self.count = np.empty(0, U64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, texts: Texts, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = texts.data.tobytes()
        flat, count = self.encode([raw[s:e].decode() for s, e in zip(starts.tolist(), ends.tolist())])
        first = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.count = (np.insert(old, at, new) for old, new in (
            (self.keys, keys), (self.first, first), (self.count, count)))
        self.ids = np.concatenate([self.ids, flat])

    def _look_up(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Each chunk's place in the table, and the documents' offsets into the chunks."""
        at, of_doc = cuts(texts, self.byte_bpe)
        held = texts.offsets[:-1] < texts.offsets[1:]
        offsets = of_doc + np.concatenate([[0], np.cumsum(held)])
        is_first = np.zeros(offsets[-1], bool)
        is_first[offsets[:-1][held]] = True
        is_last = np.zeros(offsets[-1], bool)
        is_last[offsets[1:][held] - 1] = True
        starts, ends = np.empty(offsets[-1], np.int64), np.empty(offsets[-1], np.int64)
        starts[is_first], starts[~is_first] = texts.offsets[:-1][held], at + (0 if self.byte_bpe else 1)
        ends[is_last], ends[~is_last] = texts.offsets[1:][held], at
        keys, sample, inverse = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.most:
            self._clear()
        place = np.searchsorted(self.keys, keys)
        known = self.keys[np.minimum(place, len(self.keys) - 1)] == keys if len(self.keys) else np.zeros(len(keys), bool)
        if not known.all():
            new = sample[~known]
            self._learn(texts, keys[~known], starts[new], ends[new])
            place = np.searchsorted(self.keys, keys)
        return place[inverse], offsets

    def counts(self, texts: Texts) -> np.ndarray:
        """Number of tokens of each document."""
        place, offsets = self._look_up(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self.count[place])])[offsets])

    def token_ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All documents' ids in order (uint32), and each document's offsets into them."""
        place, offsets = self._look_up(texts)
        count = self.count[place]
        ends = np.concatenate([[0], np.cumsum(count)])
        flat = np.repeat(self.first[place] - ends[:-1], count)
        flat += np.arange(len(flat))
        return self.ids[flat], ends[offsets]


def flattened(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of separately encoded words in order, and their number for each word."""
    count = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(chain.from_iterable(encoded), np.uint32, int(count.sum())), count


@lru_cache(maxsize=2)
def byte_bpe_chunks(ranks_file: str) -> DistinctChunks:
    """Chunks of a byte-level BPE vocabulary given as a file of base64 tokens and ranks.

    Names of special tokens inside a text are ordinary text.  The table lives as
    long as the Python worker, so later tasks find most chunks in it.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("corpus", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(word: str) -> list[int]:
        if len(word) < 20_000:
            return encoding.encode_ordinary(word)
        ids, at = [], 0
        for run in _LONG_BLANKS.finditer(word):
            # The pattern leaves the last blank to what follows and merges the others as one piece.
            end = run.end() - (run.end() < len(word))
            ids += encoding.encode_ordinary(word[at:run.start()]) + encoding._encode_single_piece(word[run.start():end])
            at = end
        return ids + encoding.encode_ordinary(word[at:])

    return DistinctChunks(lambda words: flattened([encode(w) for w in words]), byte_bpe=True)


def local_file(path: str) -> str:
    """A tokenizer file as the tasks see it: at its path, or as shipped with ``SparkContext.addFile``."""
    import os

    from pyspark import SparkFiles

    return path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))
