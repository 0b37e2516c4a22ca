"""Repeated passages where one phrase stands in many different surroundings."""

import random

import pytest

from pricebook.llm import repeats

LENGTH = 40


def texts(count: int) -> list[str]:
    rng = random.Random(8)
    own = lambda: "".join(rng.choices("abcdefghij ", k=45))
    phrase, passage = own()[:34], own() + own()
    return [own() + rng.choice([phrase, passage, passage[20:] + passage[:50]]) + own()[: rng.randrange(46)] for _ in range(count)]


def without_repeats(texts: list[str]) -> list[bytes]:
    seen, left = set(), []
    for data in map(str.encode, texts):
        covered = bytearray(len(data))
        for s in range(len(data) - LENGTH + 1):
            if data[s : s + LENGTH] in seen:
                covered[s : s + LENGTH] = b"\1" * LENGTH
            seen.add(data[s : s + LENGTH])
        left.append(bytes(b for b, c in zip(data, covered) if not c))
    return left


@pytest.mark.parametrize("most", [100, repeats.SUFFIX_BYTES])
def test_crowded_anchors_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "SUFFIX_BYTES", most)
    rows = texts(400)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(7)
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs, LENGTH).collect()}
    assert found == dict(enumerate(without_repeats(rows)))


def test_no_group_holds_all_texts_of_a_crowded_anchor(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SUFFIX_BYTES", 2000)
    largest = []

    def compare(held, length, shared=repeats.shared_windows):
        largest.append(sum(map(len, held)))
        return shared(held, length)

    monkeypatch.setattr(repeats, "shared_windows", compare)
    docs = spark.createDataFrame(list(enumerate(texts(400))), "doc_id long, text string")
    rows = docs.select(docs["doc_id"].alias("key"), "text").toArrow().combine_chunks().to_batches()
    ordered = lambda batches, *by: [b for t in [repeats.pa.Table.from_batches([b for b in batches if b.num_rows]).sort_by([(c, "ascending") for c in by])] for b in t.combine_chunks().to_batches()]
    anchored = ordered(repeats.anchor_rows(rows, LENGTH), "anchor", "near", "key", "start")
    unclear = spark.createDataFrame(repeats.pa.Table.from_batches(list(repeats.compare_neighbourhoods(anchored)))).filter("anchor is not null")
    found = repeats.unclear_texts(docs, unclear, LENGTH, "doc_id", "text").toArrow().combine_chunks().to_batches()
    assert sum(b.column("crowded").to_pylist().count(True) for b in found) > 300
    list(repeats.compare_texts(ordered(repeats.split_crowded(found, LENGTH), "anchor", "other", "key", "start"), LENGTH))
    assert max(largest) <= 2 * 2000
