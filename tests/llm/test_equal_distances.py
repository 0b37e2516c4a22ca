"""Vectors on a line have many equal distances; none of them may be lost to rounding."""

import numpy as np

from pricebook.llm.vector_search import Tree, distances


def test_ties_on_a_line_equal_brute_force():
    rng = np.random.default_rng(7)
    vectors = np.outer(rng.integers(-300, 300, 1200), rng.normal(size=24)) * 0.1
    ids = rng.permutation(len(vectors)).astype(np.int64)
    best, found = Tree(ids, vectors).search(ids, vectors, 10, 1.0)
    away = distances(vectors, vectors)
    np.fill_diagonal(away, np.inf)
    order = np.lexsort((np.broadcast_to(ids, away.shape), away))[:, :10]
    assert (found == ids[order]).all() and (best == np.take_along_axis(away, order, 1)).all()
