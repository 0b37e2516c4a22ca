"""Aligned tokens of two vocabularies against a plain comparison of offsets with the vocabularies' own libraries."""

import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from pricebook.llm import alignment
from pricebook.llm.bpe import byte_symbols

# Made up, with odd white space, characters that vocabularies lack, and names of special tokens as plain text.
TEXTS = ["The cat sat on the mat.", "The cats' theatre, 12345 times!", None, "", " ", "  two  spaces\n\nand lines\t", "naïve Übergröße 東京 \U0001f600 \x00", "ﬁ ligature",
         "<|endoftext|> <s> </s> <unk> <0x41> ▁", "a" * 3000, "x" + " " * 5000 + "y", "The cat sat on the mat."]


def plain(texts):
    a_path, b_path = alignment.default_paths(os.environ["TOKENIZER_DIR"])
    a, b = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    byte_of = {s: n for n, s in enumerate(byte_symbols())}
    rows, count = [], Counter()
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        names = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]], [
            bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
        if not text or any(b"".join(n) != (" " + text).encode() for n in names):
            rows.append((0, 0, "", []))
            continue
        ends = [{sum(map(len, n[: k + 1])): k for k in range(len(n))} for n in names]
        groups, links, last = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            at = ends[0][end], ends[1][end]
            groups.append("|".join(",".join(map(str, i[low : k + 1])) for i, low, k in zip(ids, last, at)))
            links.append((ids[0][at[0]], ids[1][at[1]]))
            last = at[0] + 1, at[1] + 1
        count.update(links)
        rows.append((len(ids[0]), len(ids[1]), ";".join(groups), links))
    best = {}
    for (_, y), n in count.items():
        best[y] = max(best.get(y, 0), n)
    return [(n_a, n_b, groups, sum(count[l] == best[l[1]] for l in links), sum(count[l] for l in links)) for n_a, n_b, groups, links in rows]


def test_alignment_equals_a_plain_comparison(spark):
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, links int").repartition(3)
    counted = alignment.count_links(alignment.align_tokens(rows, *alignment.default_paths()))
    found = {r["doc_id"]: (r["n_a"], r["n_b"], r["groups"], r["n_best"], r["count_sum"]) for r in counted.collect()}
    expected = plain(TEXTS)
    assert found == dict(enumerate(expected)) and sum(e[0] > 0 for e in expected) >= 7


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.count_links(alignment.align_tokens(none, *alignment.default_paths())).collect() == []
