"""Near duplicates against comparing every pair, on texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from spendlens.llm import minmax_hashing
from spendlens.llm.minmax_hashing import Similarity, min_max_signatures, near_duplicates


def shingles(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()


def plain(rows, similarity):
    sets = [(i, shingles(t, similarity.words)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if None not in (i, j) and a and len(a & b) * similarity.under >= similarity.over * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return [(i, len(s), root(i), root(i) == i) for i, s in sets]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("aeioustln") for _ in range(5)) for _ in range(400)]
    texts = [None, "", "  \n", "a", "A", "a b c d", "a b  c D", "a b c d e", "a b c d e f g h", "x" * 3000, "w " * 40_000]
    for n in range(25):
        base = rng.choices(vocabulary, k=rng.randint(5, 260))
        texts.append(" ".join(base))
        # Chains of copies drift apart, so that some are linked by others only.
        for step in range(n % 9):
            base = list(base)
            for _ in range(1 + len(base) // 60):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            texts.append(" ".join(base).upper() if step % 2 else " ".join(base))
        texts.append(" ".join(base[:len(base) * 3 // 4]))
    return [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(texts[::3])), (None, "a b c d"), (None, None), (5, "a b c d")]


@pytest.mark.parametrize("part", [2048, 3])
def test_matches_comparing_every_pair(spark, monkeypatch, rows, part):
    monkeypatch.setattr(minmax_hashing, "PART_DOCUMENTS", part)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, doc long, key string").repartition(3)
    similarity = Similarity(4, 4, 5)
    got = sorted(map(tuple, near_duplicates(df, similarity).collect()), key=str)
    assert got == sorted(plain(rows, similarity), key=str)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    errors = []
    for _ in range(40):
        values = rng.integers(0, 2**64, 1000, dtype=np.uint64)
        both = [np.sort(values[:900]), np.sort(values[100:])]
        _, signs = min_max_signatures(np.concatenate(both), np.array([0, 900, 1800]))
        errors.append((signs[0] == signs[1]).mean() - 0.8)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.035


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
