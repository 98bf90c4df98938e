"""Signature trees connect the same sets as comparing every pair."""

import numpy as np

from spendlens.llm.components import forest
from spendlens.llm.shingle_join import Similarity, tree_links


def lowest(n: int, links: list[tuple[int, int]]) -> list[int]:
    """Each set's smallest connected set."""
    root = np.arange(n)
    if links:
        a, b = np.array(links).T
        nodes, smallest = forest(a, b)
        root[nodes] = smallest
    return root.tolist()


def test_tree_links_connect_what_all_pairs_connect():
    random, similarity = np.random.default_rng(5), Similarity()
    for n in (1, 2, 9, 70):
        base = random.integers(0, 2**64, 60, dtype=np.uint64)
        sets = []
        for _ in range(n):
            changed = base.copy()
            at = random.choice(60, random.integers(0, 14), replace=False)
            changed[at] = random.integers(0, 2**64, len(at), dtype=np.uint64)
            sets.append(np.unique(changed[:random.integers(45, 61)]))
        pairs = [(i, j) for i in range(n) for j in range(i) if similarity.reached(
            len(np.intersect1d(sets[i], sets[j])), len(sets[i]) + len(sets[j]))]
        assert lowest(n, tree_links(sets, np.arange(n), similarity)) == lowest(n, pairs)
