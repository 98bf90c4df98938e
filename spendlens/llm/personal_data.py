"""Find and redact personal data with generated candidates and boosted trees.

Exact rules find e-mail addresses, IPv4 addresses, payment cards and phone numbers.
High-recall generators propose further, overlapping spans: digit groups, mixed
letters and digits, and names with an at sign.  Boosted trees judge a candidate by
its format and context, and thresholds calibrated on held-out rows select those to
redact.  The trees learn from all candidates of the corpus itself: spans that the exact
rules or a credential's label confirm, against candidates that nothing confirms
and that no rule comes close to.  Ordinary numbers, such as dates, decimals and book
numbers, are among the latter, and stay unless a credential's label precedes them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from spendlens.llm.boosted_trees import BoostedTrees
from spendlens.llm.components import stored
from spendlens.llm.text_arrays import Texts, map_texts, text_slices

KINDS = ["email", "ip", "card", "phone"]
# Most distinct candidates that the driver adds up itself while the trees learn.
DRIVER_CANDIDATES = 20_000
# Parts into which quantiles divide a feature's values.
BINS = 32
PRECISION = 0.98

_AT_NAME = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried at its start only: where it fails there, it fails within, too.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[+(]?[0-9][0-9 ()./-]{3,}[0-9]")
_MIXED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{12,}")
_HANDLE = re.compile(r"@[A-Za-z0-9_.-]{3,}")
_LABEL = re.compile(r"(token|secret|passw(?:or)?d|pwd|api[_ -]?key|key)\W{0,5}\Z", re.IGNORECASE)
# Numbers that everybody writes: dates and times, decimals, grouped thousands, and names with a year or version.
_DAY = r"(?:1[6-9]|20|21)[0-9]{2}([-/. ]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])"
_LITTLE_DAY = r"(?:0?[1-9]|[12][0-9]|3[01])([-/. ])(?:0?[1-9]|1[0-2])\2(?:1[6-9]|20|21)?[0-9]{2}"
_DATES = re.compile(rf"(?:{_DAY}|{_LITTLE_DAY})(?:[ T_-]?[0-2][0-9]:?[0-5][0-9](?::?[0-5][0-9])?)?")
_PLAIN = re.compile(r"[0-9]+\.[0-9]+|[0-9]{1,3}(?:([ .])[0-9]{3})(?:\1[0-9]{3})*|(?:1[6-9]|20|21)[0-9]{2} ?[-/] ?(?:1[6-9]|20|21)[0-9]{2}"
                    r"|(?=.*[A-Za-z]{3})(?:[A-Za-z]+|[0-9]{1,4})(?:[_-]+(?:[A-Za-z]+|[0-9]{1,4}))+")
_CONTACT = re.compile(r"(phone|tel|call|fax|mobile|card|iban|account|ssn|passport)\W{0,5}\Z", re.IGNORECASE)


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def is_book_number(text: str) -> bool:
    """Whether a text is an ISBN with a valid check digit."""
    digits = [int(c) for c in text if c.isdigit()]
    if len(digits) == 13 and text.startswith(("978", "979")):
        return (sum(digits[::2]) + 3 * sum(digits[1::2])) % 10 == 0
    return len(digits) == 10 and text.count("-") == 3 and sum(d * (10 - i) for i, d in enumerate(digits)) % 11 == 0


def is_ordinary(text: str) -> bool:
    """Whether a candidate reads as dates, a decimal, grouped thousands, a book number or plain words and years."""
    if _PLAIN.fullmatch(text) or is_book_number(text):
        return True
    at = 0
    while at < len(text):
        day = _DATES.match(text, at)
        if not day:
            return False
        at = day.end()
        while at < len(text) and text[at] in " -/":
            at += 1
    return True


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the exact rules find, leftmost without overlap for each kind."""
    spans, at, end = [], text.find("@"), 0
    while at >= 0:
        low = at
        while low > end and text[low - 1] in _AT_NAME:
            low -= 1
        domain = _DOMAIN.match(text, at + 1) if low < at else None
        if domain:
            end = domain.end()
            spans.append((low, 0, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Spans that may be personal data, also overlapping ones."""
    spans = {m.span() for rule in (_NUMBER, _HANDLE) for m in rule.finditer(text)}
    return sorted(spans | {m.span() for m in _MIXED.finditer(text) if any(c.isdigit() for c in m[0])})


def features(text: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate; none repeats a check digit or a range check."""
    body, before, after = text[start:end], text[max(0, start - 16):start], text[end:end + 2]
    digits = sum(c.isdigit() for c in body)
    letters = sum(c.isalpha() for c in body)
    groups = re.findall(r"[0-9]+", body)
    return [len(body), digits, letters, letters / len(body), len(groups), max(map(len, groups), default=0),
            min(map(len, groups), default=0), body.count("."), body.count("-"), body.count(" "), body.count("("),
            body.count("/"), body[0] == "+", body[0] == "@", sum(c in "abcdefABCDEF" for c in body) == letters,
            bool(_LABEL.search(before)), bool(_CONTACT.search(before)), before[-1:] in "\"'=:", after[:1] in "\"'",
            before[-1:].isalnum() or after[:1].isalnum(), is_ordinary(body)]


def weak_label(text: str, start: int, end: int, exact: list[tuple[int, int, int]]) -> int | None:
    """1: confirmed by a rule or a credential's label; 0: an ordinary number, or too short for any; None: left open."""
    if any(a < end and start < b for a, _, b in exact) or _LABEL.search(text[max(0, start - 16):start]):
        return 1
    digits = sum(c.isdigit() for c in text[start:end])
    return 0 if digits < 9 or is_ordinary(text[start:end]) else None


@dataclass
class SpanModel:
    """Trees and the least probability at which a candidate is redacted."""

    trees: BoostedTrees | None
    threshold: float = 1.0

    def select(self, text: str, exact: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
        """The best candidates that overlap neither exact spans nor better ones; ordinary numbers stay."""
        spans = [(a, b) for a, b in candidate_spans(text) if not any(s < b and a < e for s, _, e in exact)
                 and (_LABEL.search(text[max(0, a - 16):a]) or not is_ordinary(text[a:b]))]
        if not spans or self.trees is None:
            return []
        scores = self.trees.score(np.array([features(text, a, b) for a, b in spans], float))
        chosen: list[tuple[int, int]] = []
        for score, a, b in sorted((-s, a, b) for s, (a, b) in zip(scores.tolist(), spans)):
            if -score >= self.threshold and not any(s < b and a < e for s, e in chosen):
                chosen.append((a, b))
        return sorted(chosen)


def _marked(texts: Texts) -> np.ndarray:
    """Texts with a digit or an at sign; no rule finds anything in others."""
    return np.flatnonzero(texts.totals(((texts.data >= 48) & (texts.data <= 57)) | (texts.data == 64)))


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_slices(batch, "text"):
            x, y = [], []
            for i in _marked(texts).tolist():
                text = texts.text(i)
                exact = exact_spans(text)
                for a, b in candidate_spans(text):
                    label = weak_label(text, a, b, exact)
                    if label is not None:
                        x.append([float(v) for v in features(text, a, b)])
                        y.append(label)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.int64())],
                                             ["x", "y"])


def _training_rows(candidates: DataFrame) -> DataFrame:
    """Distinct candidates with the number of ``copies`` that each stands for."""
    return candidates.groupBy("x", "y").agg(F.count("*").alias("copies"))


def _quantiles(rows: DataFrame, copies: int) -> list[np.ndarray]:
    """Distinct quantiles of each feature, every copy counted."""
    at = F.array(*(F.lit(i * (copies - 1) // BINS) for i in range(1, BINS)))
    values = rows.select("copies", F.posexplode("x").alias("feature", "value")).groupBy("feature", "value").agg(
        F.sum("copies").alias("n"))
    values = values.withColumn("end", F.sum("n").over(Window.partitionBy("feature").orderBy("value")))
    edges = values.where(F.exists(at, lambda i: (i >= F.col("end") - F.col("n")) & (i < F.col("end"))))
    edges = edges.select("feature", "value").toPandas().sort_values("value").groupby("feature")["value"]
    return [values.to_numpy() for _, values in edges]


def _binned(trees: BoostedTrees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = trees.binned(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1))
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in bins]), *batch.columns[1:]],
                                                 ["bins", "y", "copies"])
    return run


def _totals(rows: DataFrame, most: int) -> Callable[[Callable], np.ndarray]:
    """A function that adds up f(bins, labels, copies, held) over all rows: in tasks, or here if there are few."""
    def part(f: Callable, columns: list) -> np.ndarray:
        bins, *numbers = columns
        return f(np.frombuffer(b"".join(bins.to_pylist()), np.uint8).reshape(len(bins), -1), *(c.to_numpy() for c in numbers))

    if rows.count() <= most:
        here = rows.toArrow().columns
        return lambda f: part(f, here)

    def total(f: Callable) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [part(f, batch.columns) for batch in batches if batch.num_rows]
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array([sum(sums).tobytes()])], ["sums"])
        return sum(np.frombuffer(r.sums) for r in rows.mapInArrow(run, "sums binary").collect())
    return total


def fit_span_model(df: DataFrame, text: str = "text", most: int = DRIVER_CANDIDATES) -> SpanModel:
    """Learn from all labelled candidates; without both labels, only exact rules remain.

    Up to ``most`` distinct ones are added up on the driver, more of them in tasks, with equal results.
    """
    rows = _training_rows(df.select(F.col(text).alias("text")).mapInArrow(_labelled, "x array<double>, y long"))
    rows = stored(rows, "candidates")
    copies, positive = rows.agg(F.sum("copies"), F.sum(F.col("copies") * F.col("y"))).first()
    if not copies or copies < 50 or positive in (0, copies):
        return SpanModel(None)
    trees = BoostedTrees(_quantiles(rows, copies))
    rows = rows.mapInArrow(_binned(trees), "bins binary, y long, copies long").groupBy("bins", "y").agg(
        F.sum("copies").alias("copies"))
    # Every fifth copy is held out; a hash tells whether one of the last few is.
    last = F.pmod(F.xxhash64("bins", "y"), F.lit(5)) < F.col("copies") % 5
    total = _totals(stored(rows.withColumn("held", F.floor(F.col("copies") / 5) + last.cast("long")), "binned"), most)
    learnt, positive = total(lambda bins, y, copies, held: np.array([(copies - held).sum(), ((copies - held) * y).sum()], float))
    trees.fit(positive / learnt, lambda f: total(lambda bins, y, copies, held: f(bins, y, copies - held)))

    # Held-out copies by the last of these thresholds that they reach, and the thresholds next to their scores.
    steps = np.arange(1001) / 1000

    def reached(bins: np.ndarray, y: np.ndarray, copies: np.ndarray, held: np.ndarray) -> np.ndarray:
        scores = trees.probability(bins)
        at = np.searchsorted(steps, scores, side="right") - 1
        return np.concatenate([np.bincount(at, held, 1001), np.bincount(at, held * y, 1001),
                               np.bincount(np.rint(scores * 1000).astype(np.int64), held, 1001)])

    chosen, right, near = total(reached).reshape(3, -1)
    chosen, right = (np.cumsum(n[::-1])[::-1] for n in (chosen, right))
    for i in range(500, 1001):
        if (near[i] or i == 500) and right[i] >= PRECISION * chosen[i]:
            return SpanModel(trees, float(steps[i]))
    return SpanModel(None)


RESULT = StructType([
    StructField("spans", ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                                               StructField("end", LongType())]))),
    StructField("redacted", StringType()),
])


def _redact(model: SpanModel):
    def run(texts: Texts) -> list:
        spans: list[list] = [[] for _ in range(len(texts))]
        redacted: dict[int, str] = {}
        for i in _marked(texts).tolist():
            text = texts.text(i)
            exact = exact_spans(text)
            found = sorted([*exact, *((a, len(KINDS), b) for a, b in model.select(text, exact))])
            spans[i] = [{"kind": [*KINDS, "other"][k], "start": a, "end": b} for a, k, b in found]
            out, at = [], 0
            for a, k, b in found:
                if b > at:
                    out += [text[at:a], f"<{[*KINDS, 'other'][k]}>"] if a >= at else []
                    at = b
            if found:
                redacted[i] = "".join([*out, text[at:]])
        return [spans, [redacted[i] if i in redacted else texts.text(i) for i in range(len(texts))]]
    return run


def redact_personal_data(df: DataFrame, model: SpanModel, text: str = "text",
                         result: str = "personal") -> DataFrame:
    """Add a struct column with each text's ``spans`` and the ``redacted`` text.

    Spans have a kind (``other`` for what only the trees selected) and code-point
    bounds, end exclusive; a redacted span gives way to its kind in angle
    brackets.  A null text counts as empty.  All rows and columns stay; a column
    already named ``result`` is replaced.
    """
    return map_texts(df, lambda: _redact(model), result, RESULT, text)
