"""Which tokens of two vocabularies stand for the same ends of a text, and how often across a corpus.

Tokeniser A is a byte-level BPE (a tokenizers JSON file), B a sentencepiece model.
Both encode a space followed by the text.  Tokens become Arrow lists, which are
flattened to one row per token; its end in bytes is a cumulative sum of token
lengths.  A hash join on document and end finds the offsets where tokens of both
end.  These cut a document into groups, and the two tokens that end there are
linked.

Two linked tokens end together, so the bytes of one end with the other's.  Each
token has few such partners, whatever the corpus: their number is bounded by the
vocabularies (a few hundred thousand pairs here), so counts of pairs can be sent to all tasks.
"""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricebook.llm.bpe import byte_symbols
from pricebook.session import new_work_dir

#: How byte-level BPE vocabularies of this kind split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with this much white space in a row overflow the faster encoder's stack.
MUCH_SPACE = regex.compile(r"\s{1000}")
BLOCK_CHARS = 250_000
#: A pair of linked tokens as one number: A's id times this, plus B's id.
LINK_BASE = 1 << 20


class ByteLevel:
    """Tokeniser A: its ids for many texts, and the bytes of each id."""

    def __init__(self, content: str):
        config = json.loads(content)
        byte_of = {s: b for b, s in enumerate(byte_symbols())}
        special = {t["id"] for t in config["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in config["model"]["vocab"].items() if i not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.content = content
        names = [b""] * (1 + max(ranks.values()))
        for name, i in ranks.items():
            names[i] = name
        self.bytes = pa.array(names, pa.binary())

    @cached_property
    def library(self) -> Tokenizer:
        """The vocabulary's own library: slower and larger, so loaded only when a text needs it."""
        library = Tokenizer.from_str(self.content)
        library.encode_special_tokens = True
        return library

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.library.encode(t, add_special_tokens=False).ids if MUCH_SPACE.search(t) else self.fast.encode_ordinary(t) for t in texts]


class Pieces:
    """Tokeniser B, which puts a space before each text itself."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(self.model.vocab_size())
        name = lambda i: bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode()
        self.bytes = pa.array([name(i) for i in ids], pa.binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def tokenisers(a: str, b: bytes) -> tuple[ByteLevel, Pieces]:
    """The worker's tokenisers; they outlive the task."""
    return ByteLevel(a), Pieces(b)


def token_lists(tokeniser, texts: list[str]) -> tuple[pa.ListArray, pa.Array]:
    """Ids of each text, and the bytes that they stand for together."""
    encoded = tokeniser.encode(texts)
    ends = np.append(0, np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded))))
    ids = pa.array(np.fromiter((i for own in encoded for i in own), np.int32, ends[-1]))
    ends = pa.array(ends, pa.int32())
    return pa.ListArray.from_arrays(ends, ids), pc.binary_join(pa.ListArray.from_arrays(ends, tokeniser.bytes.take(ids)), b"")


def token_ends(lists: pa.ListArray, names: pa.Array, side: str) -> pa.Table:
    """One row per token: its document, the byte it ends before, and its place and id under the side's name."""
    ids, documents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    ends = pc.cumulative_sum(pc.binary_length(names.take(ids)).cast(pa.int64())).to_numpy()
    document = documents.to_numpy()
    # The sum starts anew with each document.
    begins = np.flatnonzero(np.append(True, document[1:] != document[:-1])[: len(document)])
    before = np.append(0, ends)[begins]
    ends = ends - np.repeat(before, np.diff(np.append(begins, len(document))))
    return pa.table({"document": document, "end": ends, side: np.arange(len(ids)), f"{side}_id": ids})


def grouped(ids: pa.Array, last: np.ndarray) -> pa.Array:
    """The ids of each group, by the place of its last one, as text."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, last + 1), pa.int32()), ids.cast(pa.string())), ",")


def align(texts: list[str], a: ByteLevel, b: Pieces) -> dict[str, pa.Array]:
    """For each text the numbers of its tokens, its groups as text and its links."""
    (a_lists, a_bytes), (b_lists, b_bytes) = token_lists(a, [" " + t for t in texts]), token_lists(b, texts)
    whole = pa.array([(" " + t).encode() if t else None for t in texts], pa.binary())
    exact = pc.fill_null(pc.and_(pc.equal(a_bytes, whole), pc.equal(b_bytes, whole)), False)
    a_lists, b_lists = a_lists.filter(exact), b_lists.filter(exact)
    a_table, b_table = token_ends(a_lists, a.bytes, "a"), token_ends(b_lists, b.bytes, "b")
    both = a_table.join(b_table, ["document", "end"], join_type="inner").sort_by("a")
    groups = pc.binary_join_element_wise(grouped(a_table["a_id"].combine_chunks(), both["a"].to_numpy()), grouped(b_table["b_id"].combine_chunks(), both["b"].to_numpy()), "|")
    links = both["a_id"].to_numpy().astype(np.int64) * LINK_BASE + both["b_id"].to_numpy()
    rows = np.flatnonzero(exact.to_numpy(zero_copy_only=False))

    def counts(of) -> np.ndarray:
        out = np.zeros(len(texts), np.int64)
        out[rows] = np.bincount(of.to_numpy(), minlength=len(rows))
        return out

    ends = pa.array(np.append(0, np.cumsum(counts(both["document"]))), pa.int32())
    return {"n_a": pa.array(counts(a_table["document"])), "n_b": pa.array(counts(b_table["document"])),
            "groups": pc.binary_join(pa.ListArray.from_arrays(ends, groups), ";"), "links": pa.ListArray.from_arrays(ends, pa.array(links))}


def _blocks(batches):
    keys, texts, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column("key"), batch.column("text")):
            keys.append(key.as_py())
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= BLOCK_CHARS:
                yield keys, texts
                keys, texts, held = [], [], 0
    if keys:
        yield keys, texts


def align_tokens(df: DataFrame, byte_level_path: str, pieces_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``n_a``, ``n_b``, ``groups`` (like ``a1,a2|b1;a3|b2,b3``) and ``links`` (numbers of id pairs, see LINK_BASE).

    Texts that are null or empty, or that a tokeniser doesn't give back byte for
    byte, have no tokens.  The files are read once and sent to the executors.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        sent = df.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches):
        a, b = tokenisers(*sent.value)
        for keys, texts in _blocks(batches):
            columns = {"key": pa.array(keys), **align(texts, a, b)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    source = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, n_a long, n_b long, groups string, links array<long>").withColumnRenamed("key", key)


def partial_counts(batches):
    """How often each link occurs in a task."""
    total = None
    for batch in batches:
        links = pa.table({"link": pc.list_flatten(batch.column("links")), "n": pa.repeat(pa.scalar(1, pa.int64()), len(pc.list_flatten(batch.column("links"))))})
        counted = links.group_by("link").aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        total = counted if total is None else pa.concat_tables([total, counted]).group_by("link").aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
    if total is not None:
        yield from total.combine_chunks().to_batches(max_chunksize=50_000)


def count_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to ``aligned`` documents, in place of ``links``.

    A link counts as often as its two ids are linked in the whole corpus; it is a best one if no other id of A
    is linked more often with its id of B.  ``aligned`` is written as a table first, as it is read twice.
    """
    spark = aligned.sparkSession
    path = new_work_dir(spark, "token-links")
    aligned.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.select("links").mapInArrow(partial_counts, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    # An id of B has as many partners as the vocabularies allow.
    best = F.max("n").over(Window.partitionBy(F.col("link") % LINK_BASE))
    sent = spark.sparkContext.broadcast(counts.select("link", "n", (F.col("n") == best).cast("long").alias("best")).toArrow())
    kept = [c for c in stored.columns if c != "links"]

    def run(batches):
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                links = pa.table({"row": pc.list_parent_indices(part.column("links")), "link": pc.list_flatten(part.column("links"))})
                sums = links.join(sent.value, "link", join_type="inner").group_by("row").aggregate([("n", "sum"), ("best", "sum")])
                found = np.zeros((2, part.num_rows), np.int64)
                found[:, sums["row"].to_numpy()] = sums["best_sum"].to_numpy(), sums["n_sum"].to_numpy()
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *map(pa.array, found)], [*kept, "n_best", "count_sum"])

    return stored.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema if f.name != "links"), "n_best long", "count_sum long"]))


def default_paths(folder: str | None = None) -> tuple[str, str]:
    """The two vocabularies in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
