"""The recurrent language model against plain arithmetic, and on texts that it has not learnt from."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import language_scoring
from spendlens.llm.gated_language_model import GatedModel


def plain_log_probability(model: GatedModel, words: list[int], end: int) -> float:
    inputs, recurrent, classes, class_bias, within, word_bias = (p.astype(float) for p in model.parameters)
    state, previous, total = np.zeros(len(recurrent)), end, 0.0
    for word in words:
        drive = np.tanh(inputs[previous] + state @ recurrent)
        gate = (drive[:len(state)] + 1) / 2
        state = (1 - gate) * state + gate * drive[len(state):]
        group = np.exp(state @ classes + class_bias)
        inner = np.exp(within @ state + word_bias)
        every = (group / group.sum())[:, None] * inner / inner.sum(axis=1, keepdims=True)
        assert every.sum() == pytest.approx(1)
        total += np.log(every.ravel()[word])
        previous = word
    return total


def test_scores_equal_plain_arithmetic():
    rng = np.random.default_rng(5)
    model = GatedModel.initial(rng.integers(1, 90, 11).astype(float), hidden=4)
    model = model.with_bytes((np.frombuffer(model.to_bytes(), np.float32) + rng.normal(0, 0.3, sum(
        p.size for p in model.parameters))).astype(np.float32))
    texts = [[10], [3, 1, 10], [*rng.integers(0, 10, 70).tolist(), 10], [0, 10]]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    got = model.score(np.concatenate(texts), offsets, 10)
    assert got == pytest.approx([plain_log_probability(model, t, 10) for t in texts], rel=1e-3)


def test_known_words_and_rounds_grow_with_the_corpus():
    sizes = [10 ** n for n in range(4, 15)]
    bounds = [n / language_scoring.least_count(n) for n in sizes]
    assert bounds == sorted(bounds) and len(set(bounds)) == len(bounds)
    for parts in (0.1, 1, 170, 10_000):
        shares = language_scoring.round_shares(parts)
        assert sum(shares) == pytest.approx(1) and shares == sorted(shares)
    assert len(language_scoring.round_shares(10_000)) > len(language_scoring.round_shares(170)) > 3


def test_context_helps_on_unseen_texts(spark):
    # Made-up texts in which each word is followed by one of two others.
    rng = np.random.default_rng(11)
    texts = []
    for _ in range(1500):
        word, words = int(rng.integers(0, 40)), []
        for _ in range(60):
            words.append(f"w{word}")
            word = (word * 3 + 1 + int(rng.integers(0, 2))) % 40
        texts.append(" ".join(words))
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    scored = language_scoring.score_documents(df, F.col("doc_id") % 10 != 0).where("held_out")
    score, base = scored.agg(F.avg("score"), F.avg("base_score")).first()
    assert score > 0.9 * base
