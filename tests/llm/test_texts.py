"""Operators on texts against brute-force versions, on small made-up rows that include odd ones."""

import os
import random
import re

import numpy as np
import pytest

from pricebook.llm import bpe, jaccard, language_id, packing, repeats, simhash
from pricebook.llm.suffixes import repeated_windows, suffix_array

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Invented texts: nulls, empties, white space alone, special tokens, rare scripts, very long words and copies.
ODD = [None, "", "  \t", "a", "It's we're 12 ²³", "x\x1cy \x85z", "a<|endoftext|>b", "ΑΣ Straße été", "日本語 テスト 😀😀", "ab" * 3000, "one two three four five six", "one two three four five six"]


def documents(spark, texts, extra=""):
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefg") for _ in range(6)) for _ in range(count)]


def test_encoding_equals_the_library_and_decodes(spark):
    library = bpe.WordBpe(bpe.read_vocabulary(VOCABULARY)).library
    df = bpe.decode(bpe.encode(documents(spark, ODD), VOCABULARY), VOCABULARY)
    assert df.columns == ["doc_id", "text", "ids", "decoded"]
    for row in df.collect():
        wanted = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == wanted
        assert row["decoded"] == library.decode(wanted, skip_special_tokens=False)
    assert bpe.encode(documents(spark, []), VOCABULARY).count() == 0


def test_differencing_levels_windows_and_never_exceeds_them():
    rng = random.Random(5)
    sizes = [rng.randint(1, 100) for _ in range(200)]
    dealt = packing.pack(sizes, 100)
    assert sorted(i for window in dealt for i in window) == list(range(200))
    assert max(sum(sizes[i] for i in window) for window in dealt) <= 100
    assert packing.pack([], 100) == [] and packing.pack([60, 60, 60], 100) == [[0], [1], [2]] or len(packing.pack([60, 60, 60], 100)) == 3


def test_packing_places_every_token_once(spark):
    rows = packing.pack_documents(documents(spark, [*ODD, " ".join(words(3000, 1))]), VOCABULARY, capacity=256).collect()
    library = bpe.WordBpe(bpe.read_vocabulary(VOCABULARY)).library
    for i, text in enumerate([*ODD, " ".join(words(3000, 1))]):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2] and {r["doc_tokens"] for r in pieces} == {len(ids)}
    for name in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == name)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 256


def test_language_is_learnt_and_unknown_without_letters(spark):
    pairs = [("the cat and the dog " * 3, "en"), ("der hund und die katze " * 3, "de")] * 5 + [(None, "en"), ("12 !", None), ("und die der", None)]
    df = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(pairs)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(df, language_id.fit(df)).collect()}
    assert found[0][0] == "en" and found[1][0] == "de" and found[12][0] == "de"
    assert found[10] == found[11] == ("und", 0.0)
    assert {r["lang_pred"] for r in language_id.identify(df, language_id.fit(df.filter("lang is null"))).collect()} == {"und"}


def test_copies_do_not_change_the_language_model(spark):
    texts = [(" ".join(words(5, k)), "ab"[k % 2]) for k in range(80)]
    fit = lambda rows: language_id.fit(spark.createDataFrame(rows, "text string, lang string"), sample_per_language=20)
    once, often = fit(texts), fit(texts * 50)
    assert np.ptp(once.log_probability, 1).min() > 0 and np.array_equal(once.log_probability, often.log_probability)


def test_suffix_array_sorts_suffixes():
    rng = random.Random(2)
    for _ in range(300):
        text = bytes(rng.choice(b"abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
    assert [w.tolist() for w in repeated_windows([b"abcd", b"xbcd", b"aaaa"], 3)] == [[], [1], [1]]


def test_repeats_equal_brute_force(spark):
    shared, length = " ".join(words(30, 3)), 40
    texts = [shared, "x" + shared + "y", None, "", "é" * 100, " ".join(words(9, 4)) + shared[20:90] + shared[10:70], "z" * 200, shared, shared[:39]]
    seen, wanted = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if data[s : s + length] in seen:
                covered[s : s + length] = b"\1" * length
            seen.add(data[s : s + length])
        wanted[i] = bytes(b for b, c in zip(data, covered) if not c)
    found = repeats.remove_repeats(documents(spark, texts).withColumnRenamed("ids", "kept"), length)
    assert {r["doc_id"]: bytes(r["kept"]) for r in found.collect()} == wanted


def test_similar_documents_equal_brute_force(spark):
    base = words(300, 7)
    texts = [" ".join(base), " ".join(base[:290]), " ".join(base[20:]), " ".join([*base[:150], *words(150, 8)]), None, "", "one two", "One  TWO", " ".join(words(250, 9)), *[" ".join([*base, w]) for w in words(20, 10)]]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := re.findall(r"\S+", (t or "").lower())) else set() for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.link_similar(documents(spark, texts)).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    with pytest.raises(ValueError):
        jaccard.link_similar(documents(spark, texts), percent=50)


def test_fingerprints_of_near_copies_are_found(spark):
    base = words(400, 11)
    texts = [" ".join(base), " ".join(base), " ".join([*base, "more"]), " ".join(words(400, 12)), None, ""]
    prints = simhash.fingerprint(documents(spark, texts), ["doc_id"]).cache()
    found = {r["doc_id"]: (r["high"], r["low"]) for r in prints.collect()}
    assert found[0] == found[1] != found[3] and found[4] == found[5]
    bits = lambda a, b: sum((x ^ y & (1 << 64) - 1).bit_count() if x >= 0 <= y else ((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(a, b))
    near = {frozenset([(r["high"], r["low"]), (r["other_high"], r["other_low"])]) for r in simhash.within_radius(prints, 6).collect()}
    different = sorted(set(found.values()))
    assert near == {frozenset([a, b]) for a in different for b in different if a < b and bits(a, b) <= 6}
