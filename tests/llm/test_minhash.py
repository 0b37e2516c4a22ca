"""Near duplicates by signatures against a comparison of all pairs; all texts are made up."""

import random

import numpy as np

from pricebook.llm import linking, minhash


def expected(rows, percent, words):
    """Set size, smallest key reachable and whether it stays, by comparing all pairs."""
    sets = {}
    for key, text in rows:
        t = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        sets[key] = {tuple(t[i : i + words]) for i in range(max(len(t) - words + 1, 1))} if t else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}


def made_up_texts():
    rng = random.Random(3)
    word = lambda: f"W{rng.randrange(10**5)}"
    texts = [[word() for _ in range(rng.choice([1, 2, 5, 40, 80, 300]))] for _ in range(40)]
    base = [word() for _ in range(100)]
    for edits in list(range(1, 16)) * 4:  # a large group in which many pairs are just below or above the threshold
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = word()
        texts.append(copy)
    texts += [list(rng.choice(texts)) for _ in range(20)]
    odd = [None, "", " \n\t ", "Ä ä", "ä Ä", "one", "ONE", "one\ttwo", "One  two"]
    return list(enumerate([" ".join(t) for t in texts] + odd))


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    rows = made_up_texts()
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, component_id string").repartition(5)
    for held in (linking.HELD_SETS, 8):
        monkeypatch.setattr(linking, "HELD_SETS", held)
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(df, 80, 2).collect()}
        assert found == expected(rows, 80, 2)


def test_no_rows(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signatures_within_the_radius_share_a_chunk():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 16, (1, minhash.PLACES), dtype=np.uint64)
    for _ in range(200):
        other = one.copy()
        other[0, rng.permutation(minhash.PLACES)[: 2 * minhash.CHUNKS - 1]] ^= np.uint64(1)
        assert np.intersect1d(minhash.chunk_keys(one), minhash.chunk_keys(other)).size


def test_sketches_never_exceed_the_difference():
    rng = np.random.default_rng(2)
    a, extra = rng.integers(0, 1 << 52, 300, dtype=np.uint64), rng.integers(0, 1 << 52, 60, dtype=np.uint64)
    x, y = (np.frombuffer(linking.sketch(s), np.uint8)[None] for s in (a[:250], np.append(a, extra)))
    assert x.shape[1] * 2 == y.shape[1] and 90 <= np.bitwise_count(x ^ linking.fold(y)).sum() <= 110
