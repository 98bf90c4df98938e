"""Hard negatives against scoring every pair, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import hard_negatives


def plain(rows, is_anchor):
    whole = {i: (g, np.floor(256 * np.array(v))) for i, g, v in rows}
    expected = []
    for a in filter(is_anchor, whole):
        score = {i: int(v @ whole[a][1]) for i, (_, v) in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == whole[a][0]][:5]:
            fit = [i for i in order if whole[i][0] != whole[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            expected += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:5], 1)]
    return sorted(expected)


@pytest.mark.parametrize("anchors, candidates", [(1024, 4096), (7, 40)])
def test_matches_scoring_every_pair(spark, monkeypatch, anchors, candidates):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", candidates)
    rng = np.random.default_rng(4)
    centers = rng.normal(0, 1, (6, 8))
    rows = [(i, i % 4, (centers[i % 6] + rng.normal(0, 0.3, 8)).tolist()) for i in range(300)]
    rows += [(300 + i, i % 2, [0.5] * 8) for i in range(25)]
    odd = [(400, None, [1.0] * 8), (401, 1, None), (402, 1, [None] * 8), (410, 1, [float("inf")] * 8), (None, 1, [1.0] * 8),
           (420, 2, [])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd],
                               "vec_id long, label int, embedding array<double>, anchor string, top int").repartition(3)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_bounds_spare_scores():
    rng = np.random.default_rng(2)
    anchors = np.floor(256 * (1 + rng.normal(0, 0.01, (50, 16))))
    candidates = np.floor(256 * rng.normal(0, 1, (1000, 16)))
    floor = 0.9 * (candidates @ anchors[0]).max()
    scored = 0
    for anchor, chosen, exact in hard_negatives.AnchorTree(anchors).scores(candidates, lambda a, low, high: high >= floor):
        whole = candidates @ anchors[anchor]
        assert set(np.flatnonzero(whole >= floor)) <= set(chosen) and (exact == whole[chosen]).all()
        scored += len(chosen)
    assert scored < 0.2 * 50 * 1000


def test_empty_and_single_rows(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert hard_negatives.hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") >= 0).count() == 0
    assert hard_negatives.hard_negatives(spark.createDataFrame([(0, 1, [1.0])], schema), F.col("vec_id") >= 0).count() == 0
