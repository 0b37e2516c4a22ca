"""Stages of the corpus pipeline, on small made-up documents."""

import corpus_pipeline
from pricebook.llm import language_id


def test_unlabelled_documents_with_letters_are_kept(spark):
    texts = ["the cat and the dog", "日本語", None, "", "12 !", "é"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r["doc_id"]: r["text"] for r in kept.collect()} == {0: texts[0], 1: texts[1], 5: texts[5]}


def test_cuts_take_whole_characters_and_leave_the_rest(spark):
    # Made up for the test: the letters before the passage end in the same byte, and some texts hold U+FFFD themselves.
    passage = " ".join(map(str, range(100, 140)))
    texts = ["é" + passage, "\ufffd x ĩ" + passage + " end \ufffd", "own \ufffd text", None]
    docs = spark.createDataFrame([(i, t, t and len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {0: (texts[0], len(texts[0])), 1: ("\ufffd x  end \ufffd", 10), 2: (texts[2], 10), 3: (None, None)}


def test_language_id_sends_every_text_once(spark, monkeypatch):
    sent, identify = [], language_id.identify
    monkeypatch.setattr(language_id, "identify", lambda df, *args, **names: sent.append(df) or identify(df, *args, **names))
    docs = spark.createDataFrame([(1, "good words", "en"), (2, "12", None), (3, None, "en")], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [tuple(r) for r in kept.collect()] == [(1, "good words", "en")] and kept.columns == docs.columns
    assert sent[0].schema.simpleString().count("text:") == 1
