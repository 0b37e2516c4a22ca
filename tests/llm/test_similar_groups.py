"""Groups of similar texts against a comparison of all pairs, where many texts quote one passage."""

import random

from pricebook.llm import jaccard


def test_groups_with_a_shared_passage_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10**6)}"
    passage = [word() for _ in range(50)]
    texts = [passage + [word() for _ in range(rng.randrange(5, 60))] for _ in range(40)]
    for _ in range(60):
        copy = list(rng.choice(texts))
        for _ in range(rng.randrange(1, 4)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(copy)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.link_similar(rows).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
