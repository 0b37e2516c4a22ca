"""Groups of texts with similar sets of word n-grams, from the keys under which each set is filed.

Whoever files the sets sees to it that similar ones share a key.  Sets that do are
not compared with all others of their group.  First each one is compared with two,
the same ones in as many groups as possible, which joins nearly all that belongs
together.  Then only sets of different components are held against each other, by
sketches: bit i tells whether a set has an odd number of n-grams with hash i modulo
the sketch's length, so every bit in which two sketches differ stands for an n-gram
that only one set has.  Pairs that sketches allow are confirmed on the full sets, in
both steps.

Equal sets count as one throughout, so copies of a text cost nothing.  Texts that
are null or hold no word have no n-grams and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.components import components
from pricebook.llm.memory import gives_back
from pricebook.llm.rolling import mix
from pricebook.llm.shingles import MOST_TEXTS, shingle_sets
from pricebook.session import new_work_dir, reliable_checkpoint

#: Bytes of text handled at once.
BLOCK_BYTES = 1 << 19
#: Sets that a task remembers, so as not to file their copies.
MOST_SEEN = 500_000
#: Sets whose texts are found by sending their keys to all tasks; more are found by a shuffle.
MOST_SENT_KEYS = 1_000_000
#: A sketch has at least so many bits for each n-gram, which leaves few pairs between the threshold and what it can tell.
SKETCH_BITS = 2
SHORTEST_SKETCH = 256
#: Sets of one group that a task holds at once; larger groups are compared in blocks of half as many.
HELD_SETS = 4096
#: A key with so few sets yields their pairs as they are, which takes less room than a sketch for each of its sets.
FEW_SETS = 4
#: Sets that meet under several keys are paired under one, if it is among this many of the most crowded keys of both.
KNOWN_KEYS = 8


def text_blocks(batches):
    """Keys and texts (as bytes), a bounded number of texts and bytes at a time."""
    keys, texts, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column("key"), batch.column("text")):
            keys.append(key.as_py())
            texts.append(text.as_py() or b"")
            held += len(texts[-1])
            if held >= BLOCK_BYTES or len(texts) == MOST_TEXTS:
                yield keys, texts
                keys, texts, held = [], [], 0
    if texts:
        yield keys, texts


def sketch(hashes: np.ndarray) -> bytes:
    bits = max(SHORTEST_SKETCH, 1 << (SKETCH_BITS * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def fold(sketches: np.ndarray) -> np.ndarray:
    """Sketches (rows of bytes) at half their length."""
    half = sketches.shape[1] // 2
    return sketches[:, :half] ^ sketches[:, half:]


def sketches_allow(a: np.ndarray, b: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can be similar, by their sketches (last axis: bytes) and the sum of their sizes.

    Common n-grams are at least p times the union, so at most (1 - p) / (1 + p) of the sum are different.
    """
    different = np.bitwise_count(a ^ b).sum(-1, dtype=np.int64)
    return different * (100 + percent) <= (100 - percent) * total


def set_ids(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ids of non-empty sets; equal sets have equal ones."""
    return np.add.reduceat(mix(hashes + np.uint64(1)), np.cumsum(sizes) - sizes) if len(sizes) else np.zeros(0, np.uint64)


@gives_back
def describe_sets(batches, words: int):
    """For each text: its set's size, id and sketch."""
    for keys, texts in text_blocks(batches):
        hashes, sizes = shingle_sets(texts, words)
        filled = np.flatnonzero(sizes)
        ids, sketches = np.zeros(len(texts), np.uint64), [None] * len(texts)
        ids[filled] = set_ids(hashes, sizes[filled])
        for i, own in zip(filled.tolist(), np.split(hashes, np.cumsum(sizes[filled])[:-1])):
            sketches[i] = sketch(own)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sizes), pa.array(ids.view(np.int64)), pa.array(sketches, pa.binary())], ["key", "size", "set", "sketch"])


@gives_back
def file_sets(batches, words: int, file_under: Callable):
    """A row for each key that a text's set is filed under.

    Of equal sets that a task sees, the first one is filed; so a group of copies has one row a task under each key.
    """
    seen: set[int] = set()
    for _, texts in text_blocks(batches):
        hashes, sizes = shingle_sets(texts, words)
        sizes = sizes[sizes > 0]
        if not len(sizes):
            continue
        ids, fresh = set_ids(hashes, sizes), np.zeros(len(sizes), bool)
        for i, name in enumerate(ids.tolist()):
            if name not in seen:
                fresh[i] = True
                seen.add(name)
        if len(seen) > MOST_SEEN:
            seen.clear()
        files, of_each = file_under(hashes, sizes)
        kept = np.repeat(fresh, of_each)
        yield pa.RecordBatch.from_arrays([pa.array(column[kept].view(np.int64)) for column in (files, np.repeat(ids, of_each))], ["file", "set"])


@gives_back
def whole_sets(batches, words: int):
    """The n-gram hashes of each text, for its key."""
    for keys, texts in text_blocks(batches):
        hashes, sizes = shingle_sets(texts, words)
        packed = np.split(hashes, np.cumsum(sizes)[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([h.tobytes() for h in packed], pa.binary())], ["key", "hashes"])


def are_similar(percent: int):
    def run(batches):
        for batch in batches:
            fits = []
            for a, b in zip(batch.column("a_hashes"), batch.column("b_hashes")):
                x, y = (np.frombuffer(side.as_py(), np.uint64) for side in (a, b))
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                fits.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))
    return run


def meetings(batches):
    """From rows in order of their key: those whose key other sets share, with the key's first set and the one before."""
    file = first = last = None
    for batch in batches:
        rows = []
        for name, own in zip(batch.column("file").to_pylist(), batch.column("set").to_pylist()):
            if name != file:
                file, first, last = name, own, None
                continue
            if own == (first if last is None else last):
                continue
            if last is None:
                rows.append((name, first, None, None))
            rows.append((name, own, first, last))
            last = own
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], ["file", "set", "first", "before"])


def allowed_pairs(percent: int):
    """Of pairs with both sketches and sizes, those that can be similar."""
    def run(batches):
        for batch in batches:
            fits = []
            sizes = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
            for a, b, total in zip(batch.column("a_sketch"), batch.column("b_sketch"), sizes):
                x, y = (np.frombuffer(side.as_py(), np.uint8)[None] for side in (a, b))
                while x.shape != y.shape:
                    x, y = (fold(x), y) if x.shape[1] > y.shape[1] else (x, fold(y))
                fits.append(bool(sketches_allow(x, y, total, percent)[0]))
            yield batch.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))
    return run


def compare_block(sets, components_, sizes, sketches, percent: int):
    """Pairs of sets of different components that sketches allow; sketches of like length are compared at once."""
    lengths = np.fromiter(map(len, sketches), np.int64, len(sketches))
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        rows = np.frombuffer(b"".join([sketches[i] for i in own]), np.uint8).reshape(len(own), -1)
        # Similar sets' sketches have one length, or one has twice the other's.
        for others in (own, np.flatnonzero(lengths == 2 * length)):
            if not len(others):
                continue
            facing = rows if others is own else fold(np.frombuffer(b"".join([sketches[i] for i in others]), np.uint8).reshape(len(others), -1))
            words, facing = rows.view(np.uint64), np.ascontiguousarray(facing).view(np.uint64)
            for k, i in enumerate(own.tolist()):
                rest = slice(k + 1, None) if others is own else slice(None)
                apart = np.flatnonzero(components_[others[rest]] != components_[i])
                if len(apart):
                    fits = sketches_allow(words[k], facing[rest][apart], sizes[i] + sizes[others[rest][apart]], percent)
                    for j in others[rest][apart[fits]].tolist():
                        yield min(sets[i], sets[j]), max(sets[i], sets[j])


def open_pairs(percent: int):
    """Pairs that are still to be confirmed, from rows in order of their block of a key's sets.

    ``crowded`` holds some of the keys that each set is filed under.  A pair that shares any of them is left to the smallest one.
    """
    def pairs(file, rows):
        sets, labels, sizes, sketches, crowded = zip(*rows)
        keys = dict(zip(sets, map(frozenset, crowded)))
        for a, b in compare_block(sets, np.array(labels), np.array(sizes), sketches, percent):
            if min(keys[a] & keys[b], default=file) == file:
                yield a, b

    def run(batches):
        block, rows = None, []
        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in ("file", "low", "high", "set", "component", "size", "sketch", "crowded")]
            for file, low, high, *row in zip(*columns):
                if (file, low, high) != block:
                    found += pairs(block[0], rows) if rows else []
                    block, rows = (file, low, high), []
                rows.append(row)
            yield _pair_batch(found)
        yield _pair_batch(pairs(block[0], rows) if rows else [])
    return run


def _pair_batch(found) -> pa.RecordBatch:
    unique = sorted(set(found))
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in unique], pa.int64()) for k in (0, 1)], ["a", "b"])


def pairs_of_few(rows: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of sets of different components that share a key, from all ``file``, ``set``, ``component`` of keys with few sets."""
    members = rows.groupBy("file").agg(F.collect_list(F.struct("set", "component")).alias("members"))
    each = members.select(F.explode("members").alias("one"), "members")
    others = F.filter("members", lambda other: (other["set"] > F.col("one.set")) & (other["component"] != F.col("one.component")))
    return each.select(F.col("one.set").alias("a"), F.explode(others["set"]).alias("b")).distinct()


def allowed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that can be similar by their sketches."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set").alias(side), F.col("size").alias(f"{side}_size"), F.col("sketch").alias(f"{side}_sketch")), side)
    return pairs.mapInArrow(allowed_pairs(percent), "a long, b long")


def confirmed(pairs: DataFrame, sets: DataFrame, source: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar; only their texts are read again."""
    named = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    wanted = reliable_checkpoint(named.join(sets.select("set", "key"), "set"))
    sent = F.broadcast(wanted) if wanted.count() <= MOST_SENT_KEYS else wanted
    texts = source.join(sent, "key").select(F.col("set").alias("key"), "text")
    whole = reliable_checkpoint(texts.mapInArrow(lambda batches: whole_sets(batches, words), "key long, hashes binary"))
    both = pairs.join(whole.select(F.col("key").alias("a"), F.col("hashes").alias("a_hashes")), "a").join(
        whole.select(F.col("key").alias("b"), F.col("hashes").alias("b_hashes")), "b")
    return reliable_checkpoint(both.mapInArrow(are_similar(percent), "a long, b long"))


def link_filed(df: DataFrame, file_under: Callable, percent: int, words: int, key: str, text: str) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable over similar texts.

    ``file_under(hashes, sizes)`` takes the n-gram hashes of non-empty sets, ascending within each, and returns the keys
    of one set after the other and how many each has.  Document keys must be unique.
    """
    spark = df.sparkSession
    source = df.select(df[key].alias("key"), df[text].cast("binary").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    path = new_work_dir(spark, "shingle-sets")
    source.mapInArrow(lambda batches: describe_sets(batches, words), f"key {kind}, size long, set long, sketch binary").write.parquet(path)
    described = spark.read.parquet(path)
    sets = reliable_checkpoint(described.filter("size > 0").groupBy("set").agg(
        F.min("key").alias("key"), *[F.first(c).alias(c) for c in ("size", "sketch")]))

    # The keys take more room than all else and are read once, so they are made from the texts on the way, not stored.
    filed = source.mapInArrow(lambda batches: file_sets(batches, words, file_under), "file long, set long")
    shared = reliable_checkpoint(filed.repartition("file").sortWithinPartitions("file", "set")
                                 .mapInArrow(meetings, "file long, set long, first long, before long"))
    met = shared.select("set", F.explode(F.array("first", "before")).alias("other")).filter("set != other")
    met = met.select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct()
    first = reliable_checkpoint(allowed(met, sets, percent))
    labels = components(confirmed(first, sets, source, percent, words))

    labelled = shared.select("file", "set").join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    mixed = labelled.groupBy("file").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("set").alias("n")).filter("least != most")
    path = new_work_dir(spark, "open-keys")
    labelled.join(mixed.select("file", "n"), "file").write.parquet(path)
    meeting = spark.read.parquet(path)
    few = allowed(pairs_of_few(meeting.filter(F.col("n") <= FEW_SETS)).join(first, ["a", "b"], "left_anti"), sets, percent)
    # A larger key's sets are dealt into blocks, so that each pair of blocks fits in a task; nearly always there is one.
    blocks = F.when(F.col("n") <= HELD_SETS, 1).otherwise(F.ceil(F.col("n") / (HELD_SETS // 2))).cast("int")
    rows = meeting.filter(F.col("n") > FEW_SETS).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
    keys = F.sort_array(F.collect_list(F.struct("n", "file")), asc=False)["file"]
    crowded = rows.groupBy("set").agg(F.slice(keys, 1, KNOWN_KEYS).alias("crowded"))
    rows = rows.withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "file", F.least("block", "facing").alias("low"), F.greatest("block", "facing").alias("high"), "set", "component")
    rows = rows.join(sets.select("set", "size", "sketch").join(crowded, "set"), "set").repartition("file", "low", "high").sortWithinPartitions("file", "low", "high")
    rest = rows.mapInArrow(open_pairs(percent), "a long, b long").join(first, ["a", "b"], "left_anti")
    joined = confirmed(reliable_checkpoint(rest.union(few).distinct()), sets, source, percent, words)
    for side in ("a", "b"):
        joined = joined.join(labels.withColumnRenamed("node", side), side, "left").withColumn(side, F.coalesce("component", side)).drop("component")
    merged = components(joined).select(F.col("node").alias("component"), F.col("component").alias("merged"))

    named = sets.select("set", F.col("key").alias("first_key")).join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    named = named.join(merged, "component", "left").select("set", "first_key", F.coalesce("merged", "component").alias("class"))
    smallest = named.groupBy("class").agg(F.min("first_key").alias("component_id"))
    classes = named.join(smallest, "class").select("set", "component_id")
    out = described.select("key", "size", F.when(F.col("size") > 0, F.col("set")).alias("set")).join(classes, "set", "left")
    return out.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
