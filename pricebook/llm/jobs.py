"""The corpus operators bound to a folder of input tables: ``job(spark, tables_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding) as Parquet.  The tokenizer
vocabularies lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm import alignment, bpe, hosts, jaccard, language_id, main_text, minhash, packing, periodic, repeats, vector_search, warc
from pricebook.session import new_work_dir

VOCABULARY = "word_bpe_49k.json"
URL_RULES = [
    hosts.Rule("block", "net", "/"), hosts.Rule("allow", "example.net", "/en/"),
    hosts.Rule("block", "example.com", "/de/"), hosts.Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    return bpe.check_round_trip(_table(spark, tables_dir, "documents"), _vocabulary())


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), _vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled four fifths that are not held out."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.fit(documents.filter(~held_out))
    return language_id.identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's place among the links."""
    return hosts.judge(_table(spark, tables_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives in a fresh folder and read back."""
    folder = new_work_dir(spark, "warc")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, F.col("vec_id") % 100 == 0, 10)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that also start earlier in the corpus."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), spans.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard.link_similar(_table(spark, tables_dir, "documents"), percent=85, words=4)


def drop_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group with a similarity of 0.8 or more in word pairs stays."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), percent=80, words=2)


def describe_runs(documents: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the longest of them, and digests of all runs and of the collapsed text."""
    found = periodic.periodic_runs(documents)
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))  # the earliest of the longest
    longest = F.array_max(order)
    length, start, period = longest["length"], -longest["col2"], -longest["col3"]
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def link_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual these links are in the corpus."""
    aligned = alignment.align_tokens(_table(spark, tables_dir, "documents"), *alignment.default_paths())
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    n = F.size("links").cast("long")
    counted = alignment.count_links(aligned.select("doc_id", "n_a", "n_b", n.alias("n_groups"), n.alias("n_links"), digest.alias("groups_sha256"), "links"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    texts = main_text.extract(pages.select("page_id", "url", "html"), main_text.fit(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
