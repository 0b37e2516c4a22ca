"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` has the columns of the
``documents`` table, and returns what goes on; the last one returns the pieces of
the sequences.  ``run`` applies them in order, each result written as Parquet
before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm import jaccard, language_id, packing, repeats
from pricebook.session import new_work_dir

VOCABULARY = "word_bpe_49k.json"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold no text in any language: null, empty or without letters."""
    model = language_id.fit(docs)
    if not model.languages:  # without labels every text is unknown, also a clean one
        return language_id.with_letters(docs)
    # The texts go to the workers and back as they are, without a second copy of them to predict from.
    predicted = language_id.identify(docs, model, predicted="_language", score="_likelihood")
    return predicted.filter(F.col("_language") != language_id.UNKNOWN).drop("_language", "_likelihood")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 or more in five-word shingles, keep the one with the smallest id."""
    linked = jaccard.link_similar(docs)
    return docs.join(linked.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every string of 100 bytes that also starts earlier in the corpus; characters cut through at the edges go too."""
    cut = repeats.remove_repeats(docs, characters=True)
    shorter, left = F.size("removed") > 0, F.col("kept").cast("string")
    changed = {"text": left, "n_chars": F.length(left).cast("long")}
    return cut.select([F.when(shorter, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else c for c in docs.columns])


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language id", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
