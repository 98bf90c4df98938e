"""Line-first cleaning of documents.

Each line is judged on its own: lines that read as navigation, boilerplate,
symbol noise or unpunctuated word lists are removed, and a document that loses
too much of its text this way is rejected as a whole.  Documents with too few
words or too many repeated phrases are rejected before that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from spendlens.llm.text_arrays import SPACE, U64, Texts, map_texts, mix, shingle_hashes, string_array

# Phrases (lower case) that mark a line as boilerplate where it is short or holds little else.
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under the", "this work is licensed", "terms of service",
    "terms of use", "privacy policy", "cookie policy", "uses cookies", "accept cookies", "enable javascript",
    "javascript is disabled", "subscribe to our newsletter", "lorem ipsum",
    "alle rechte vorbehalten", "lizenziert unter", "nutzungsbedingungen", "datenschutzerklärung", "verwendet cookies",
    "cookies akzeptieren", "javascript aktivieren", "newsletter abonnieren",
    "tous droits réservés", "sous licence", "conditions d'utilisation", "politique de confidentialité", "utilise des cookies",
    "accepter les cookies", "activer javascript", "abonnez-vous à notre newsletter",
    "todos los derechos reservados", "bajo licencia", "términos de uso", "política de privacidad", "utiliza cookies",
    "aceptar cookies", "activar javascript", "suscríbete a nuestro boletín",
)
SENTENCE_MARKS = ".!?:;,\"'()…。！？：；，、।؟۔»”’"
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|>"


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the rules; shares are of a line's words, losses of a document's word characters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_separator_share: float = 0.2
    max_symbol_share: float = 1.0
    max_shout_share: float = 0.5
    min_unpunctuated_words: int = 8
    max_notice_words: int = 20
    min_boilerplate_share: float = 0.2
    max_lost_percent: int = 50


RESULT = StructType([
    StructField("n_words", LongType()), StructField("word_chars", LongType()), StructField("n_symbols", LongType()),
    StructField("n_dup_lines", LongType()), StructField("n_repeat_words", LongType()),
    StructField("base_failed", BooleanType()), StructField("kept", BooleanType()),
    StructField("n_lines_removed", LongType()), StructField("clean_text", StringType()),
])


def _bytes(chars: str) -> np.ndarray:
    """A table that marks the final byte of each character; only ASCII ones are exact."""
    table = np.zeros(256, bool)
    table[[ord(c) for c in chars if ord(c) < 128]] = True
    return table


_SYMBOL, _SEPARATOR, _MARK = _bytes(SYMBOLS), _bytes(SEPARATORS), _bytes(SENTENCE_MARKS)
_WIDE_MARKS = [c.encode() for c in SENTENCE_MARKS if ord(c) > 127]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _of_document(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return mix(hashes + doc.astype(U64) * U64(0xA24BAED4963EE407))


def _sums(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums[ends] - sums[starts]


def _found(data: np.ndarray, phrases: list[bytes]) -> np.ndarray:
    """Positions at which one of the phrases starts, in order."""
    text, at = data.tobytes(), []
    for phrase in phrases:
        i = text.find(phrase)
        while i >= 0:
            at.append(i)
            i = text.find(phrase, i + len(phrase))
    return np.sort(np.array(at, np.int64))


def clean_lines(texts: Texts, rules: LineRules) -> list:
    data, words, lines, n = texts.data, texts.words, texts.lines, len(texts)
    counts = np.diff(words.offsets)
    in_word = ((data & 0xC0) != 0x80) & ~SPACE[data]
    symbol = _SYMBOL[data]
    word_chars = texts.totals(in_word)

    hashes = texts.hashes(words.starts, words.ends)
    line_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    held = line_words > 0
    line_doc = lines.doc[held]
    keys = np.unique(_of_document(texts.hashes(lines.starts[held], lines.ends[held]), line_doc), return_index=True)[1]
    dup_lines = np.bincount(line_doc, minlength=n) - np.bincount(line_doc[keys], minlength=n)

    windows, at = shingle_hashes(hashes, words.offsets, 3)
    doc = np.repeat(np.arange(n), np.diff(at))
    again = np.flatnonzero(_repeated(_of_document(windows, doc)))
    first = words.offsets[doc[again]] + again - at[doc[again]]
    repeated = np.zeros(len(hashes) + 3, bool)
    for k in range(3):
        repeated[first + k] = True
    repeat_words = np.bincount(words.doc[repeated[:len(hashes)]], minlength=n)
    failed = (counts < rules.min_words) | (100 * repeat_words > rules.max_repeat_percent * counts)

    size = np.maximum(line_words, 1)
    lowered = texts.lowered().data
    marks = _MARK[data]
    if len(data) and data.max() > 127:
        marks[_found(data, _WIDE_MARKS)] = True
    pairs = np.zeros(len(data), bool)
    pairs[1:] = (data[1:] == 33) & (data[:-1] == 33)
    pairs[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = False
    bad = _sums(_SEPARATOR[data], lines.starts, lines.ends) > rules.max_separator_share * size
    bad |= _sums(symbol, lines.starts, lines.ends) > rules.max_symbol_share * size
    bad |= _sums(pairs, lines.starts, lines.ends) > rules.max_shout_share * size
    bad |= (line_words >= rules.min_unpunctuated_words) & (_sums(marks, lines.starts, lines.ends) == 0)
    phrase_words = np.zeros(len(bad), np.int64)
    for phrase in BOILERPLATE:
        hits = _found(lowered, [phrase.encode()])
        line = np.searchsorted(lines.starts, hits, side="right") - 1
        # The end of one document and the beginning of the next say nothing together.
        np.add.at(phrase_words, line[hits + len(phrase.encode()) <= lines.ends[line]], len(phrase.split()))
    bad |= (phrase_words > 0) & ((size <= rules.max_notice_words)
                                 | (phrase_words >= rules.min_boilerplate_share * size))
    bad &= held

    chars = _sums(in_word, lines.starts, lines.ends)
    lost = np.bincount(lines.doc, weights=chars * bad, minlength=n).astype(np.int64)
    kept = ~failed & (100 * lost <= rules.max_lost_percent * word_chars)

    # A removed line takes its line feed along, the last line the one before it.
    drop = np.zeros(len(data) + 1, np.int32)
    starts, ends = lines.starts[bad], lines.ends[bad]
    is_last = ends == texts.offsets[lines.doc[bad] + 1]
    np.add.at(drop, np.where(is_last, np.maximum(starts - 1, texts.offsets[lines.doc[bad]]), starts), 1)
    np.add.at(drop, np.where(is_last, ends, ends + 1), -1)
    stay = np.cumsum(drop[:-1]) == 0
    clean = string_array(data[stay], np.concatenate([[0], np.cumsum(texts.totals(stay))]))
    return [counts, word_chars, texts.totals(symbol), dup_lines, repeat_words, failed, kept,
            np.bincount(lines.doc[bad], minlength=n), clean]


def clean_documents(df: DataFrame, text: str = "text", result: str = "cleaning",
                    rules: LineRules = LineRules()) -> DataFrame:
    """Judge every document line by line and add the struct column ``result``.

    All rows and columns stay (a column already named ``result`` is replaced);
    filter on ``cleaning.kept`` and take ``cleaning.clean_text`` to apply the
    verdict.  A null text counts as empty and is rejected for having too few
    words; repeated rows are judged alike.  Texts are processed in place, each
    by the task that reads it.
    """
    return map_texts(df, lambda: lambda texts: clean_lines(texts, rules), result, RESULT, text)
