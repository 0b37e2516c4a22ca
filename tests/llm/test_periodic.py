"""Periodic runs against a search of all starts and periods; all texts are made up."""

import random

import numpy as np

from pricebook.llm import periodic


def expected(words):
    """All runs as (start, length, period), by trying every period."""
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(periodic.SHORTEST_RUN, 2 * q):
                runs.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in runs.items())


def made_up_texts():
    rng = random.Random(4)
    texts = [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 300, ["a", "b"] * 6, ["a", "A"] * 20]
    fib = ["a"], ["a", "b"]
    while len(fib[1]) < 200:  # many overlapping runs
        fib = fib[1], fib[1] + fib[0]
    texts.append(fib[1])
    for _ in range(150):
        text = []
        for _ in range(rng.randrange(1, 5)):
            letters = [rng.choice("abcdefgh"[: rng.randrange(1, 8)]) for _ in range(rng.randrange(1, 25))]
            text += letters * rng.randrange(1, 9) + letters[: rng.randrange(len(letters))]
        texts.append(text)
    return texts + texts[20:40]


def test_runs_equal_those_of_every_period():
    texts = made_up_texts()
    ids = np.array([hash(w) % 1000003 for t in texts for w in t])
    sizes = list(map(len, texts))
    edges = np.append(0, np.cumsum(sizes))
    start, end, period = periodic.find_runs(ids, np.repeat(np.arange(len(texts)), sizes))
    assert start.tolist() == sorted(start.tolist())
    for i, text in enumerate(texts):
        own = (start >= edges[i]) & (start < edges[i + 1])
        assert list(zip((start - edges[i])[own].tolist(), (end - start)[own].tolist(), period[own].tolist())) == expected(text)


def test_collapsed_texts(spark):
    rows = [(1, "x " + "a  b\t" * 6 + "c"), (2, None), (3, " \n "), (3, "é " * 12), (4, "one two")]
    found = periodic.periodic_runs(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")).collect()
    assert sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found) == [
        (1, [(1, 12, 2)], "x a b c"), (2, [], ""), (3, [], ""), (3, [(0, 12, 1)], "é"), (4, [], "one two")]
    assert periodic.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
