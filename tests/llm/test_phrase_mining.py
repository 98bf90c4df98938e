"""Collocations against counting every phrase, on texts made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from spendlens.llm import phrase_mining
from spendlens.llm.phrase_mining import Collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, rules):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for i in range(len(w)):
                for k in range(i + 1, min(i + 4, len(w)) + 1):
                    counts[lang or "und"][tuple(w[i:k])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= rules.min_count}
        absorbed = {q[i:i + n] for q, b in frequent.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)
                    if 100 * b >= rules.absorbed_percent * f[q[i:i + n]]}
        best = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, _, l, r = min((rules.scale * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), a, l, r))
        out += [(lang, rank, phrase.decode(), a, l, r, words[lang], -s)
                for rank, (s, _, phrase, a, l, r) in enumerate(sorted(best)[:rules.most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = [*"abcdefgh", "É", "zß", "\x1c", "ﬀ", "𝒳"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = []
    for n in range(250):
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!"]) for w in words)
        texts.append((rng.choice(["en", "en", "en", "de", None, "und"]), text + "Hot Pair " * (n % 7) + rng.choice("pqrst")))
    return texts + [("en", None), (None, ""), ("xx", " . "), ("en", "long " * 50_000), ("fr", "a b")] + texts[:20]


@pytest.mark.parametrize("suffixes", [phrase_mining.PAIR_SUFFIXES, 60])
def test_matches_counting_every_phrase(spark, monkeypatch, rows, suffixes):
    # Small blocks spread frequent pairs and triples over several.
    monkeypatch.setattr(phrase_mining, "PAIR_SUFFIXES", suffixes)
    monkeypatch.setattr(phrase_mining, "BLOCK_SUFFIXES", 5 * suffixes)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, words string").repartition(3)
    for rules in (Collocations(min_count=5, most=40), Collocations(min_count=30)):
        assert sorted(map(tuple, phrase_mining.collocations(df, rules).collect())) == plain(rows, rules)


def test_words_that_name_languages(spark):
    rows = [("en", "es de en es "), ("es", "en es de en "), ("de", "de en de es ")] * 12
    df = spark.createDataFrame(rows, "lang string, text string")
    rules = Collocations(min_count=5)
    assert sorted(map(tuple, phrase_mining.collocations(df, rules).collect())) == plain(rows, rules)


def test_equal_partitions_are_counts():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 5, (4, 3000)).astype(np.uint64)
    for d in range(1, 4):
        words[d][words[d - 1] == 0] = 0
    weight = rng.integers(1, 4, 3000)
    got = {tuple(words[:k, p].tolist()): n for k, at, count in phrase_mining.equal_partitions(
        words, weight, np.arange(3000), np.zeros(1, np.int64), 0, 20) for p, n in zip(at, count.tolist())}
    expected = collections.Counter()
    for row, n in zip(words.T.tolist(), weight.tolist()):
        for k in range(1, 5):
            if row[k - 1]:
                expected[tuple(row[:k])] += n
    assert got == {p: n for p, n in expected.items() if n >= 20}


def test_empty_table(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
