"""Removing passages that repeat, byte for byte, anywhere earlier in a corpus.

A byte is removed if a string of ``length`` bytes covers it that also starts
earlier: in a document with a smaller key, or further to the front of the same
one.  Strings are judged on the input and never cross documents.

1. Every string is filed under its anchor, the lowest hash of the runs of
   ``ANCHOR_BYTES`` in it.  Neighbouring strings mostly share an anchor, so about
   one row in 35 bytes is shuffled, and equal strings always meet.
2. Where whole neighbourhoods of an anchor are equal, all but the first go.
3. The first of each different neighbourhood may still share some strings with
   others.  Their text is fetched, and suffix arrays of it show which.  Where an
   anchor has more text than one array takes (a phrase or the edge of a passage
   that many documents quote), each string is filed under two hashes of its own
   instead, so that no task holds the anchor's texts.
4. Documents are joined with their spans and cut.

Null texts count as empty.  Keys must be unique; other columns are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm.memory import gives_back
from pricebook.llm.rolling import LONGEST, mix, run_hashes, running_sums
from pricebook.llm.suffixes import repeated_windows
from pricebook.session import reliable_checkpoint

ANCHOR_BYTES = 32
#: Strings whose anchors are found at once.
BLOCK_BYTES = 1 << 19
#: Text, in bytes, from which on a suffix array takes no further anchor; an anchor with more is split by window.
SUFFIX_BYTES = 1 << 20
#: Documents cut at once, so that a task holds few of them a second time.
CUT_ROWS = 1000
#: Numbers that stand for the bytes in a window's second hash.
SECOND_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25))


def anchors(data: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same anchor: (anchor, hash of all their text, first start, number).

    ``last`` gives for each byte the last start of a window in its document.
    """
    span = min(ANCHOR_BYTES, length)
    sums = running_sums(data)
    at = np.arange(len(data) - span + 1)
    # The place in the last bits makes the first of equal hashes the lowest, and tells them apart.
    place = np.uint64(LONGEST.bit_length())
    lowest = mix(run_hashes(sums, at, at + span)) >> place << place | at.astype(np.uint64)
    width, covered = length - span + 1, 1
    while 2 * covered <= width:
        lowest = np.minimum(lowest[:-covered], lowest[covered:])
        covered *= 2
    if covered < width:
        lowest = np.minimum(lowest[: covered - width], lowest[width - covered :])
    own = last[: len(lowest)]
    first = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (own[1:] != own[:-1])))
    final = np.minimum(np.append(first[1:], len(lowest)) - 1, own[first])
    kept = first <= final
    first, final = first[kept], final[kept]
    return lowest[first] >> place, mix(run_hashes(sums, first, final + length)), first, final - first + 1


@gives_back
def anchor_rows(batches, length: int):
    """Rows (anchor, near, key, start, windows) of all texts, a block of bytes at a time."""
    def rows(keys: list, starts: list[int], texts: list[bytes]):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = np.cumsum(sizes) - sizes
        anchor, near, first, windows = anchors(np.frombuffer(b"".join(texts), np.uint8), np.repeat(offsets + sizes - length, sizes), length)
        text = np.searchsorted(offsets, first, side="right") - 1
        # Copies within the block are settled here: all but the first go, each under a number of its own below zero,
        # so that a passage of many documents sends one row per block to its anchor's task.
        place = np.empty(len(texts), np.int64)
        place[sorted(range(len(texts)), key=lambda k: (keys[k], starts[k]))] = np.arange(len(texts))
        order = np.lexsort((first, place[text], near, anchor))
        again = order[1:][(anchor[order[1:]] == anchor[order[:-1]]) & (near[order[1:]] == near[order[:-1]])]
        anchor[again] = mix(near[again] + again.astype(np.uint64)) | np.uint64(1 << 63)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(near.view(np.int64)), pa.array(keys).take(pa.array(text)), pa.array(first - offsets[text] + np.array(starts)[text]), pa.array(windows.astype(np.int32))],
            ["anchor", "near", "key", "start", "windows"])

    keys, starts, texts, held = [], [], [], 0
    for batch in batches:
        for key, text in zip(batch.column("key"), batch.column("text")):
            data = as_bytes(text)
            # Long texts are taken in parts that overlap, so that every window is whole in one of them.
            for start in range(0, len(data) - length + 1, BLOCK_BYTES):
                part = data[start : start + BLOCK_BYTES + length - 1]
                keys.append(key.as_py())
                starts.append(start)
                texts.append(part)
                held += len(part)
                if held >= BLOCK_BYTES:
                    yield from rows(keys, starts, texts)
                    keys, starts, texts, held = [], [], [], 0
    if texts:
        yield from rows(keys, starts, texts)


def compare_neighbourhoods(batches):
    """From rows in order of anchor, neighbourhood and place: those to remove (no anchor), and those to look into.

    Rows with an anchor below zero are to be removed already.

    The first row of a neighbourhood is looked into if its anchor has others.
    One row waits for that at most, so an anchor may have any number of rows.
    """
    anchor = near = waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, n = (batch.column(c).to_numpy() for c in ("anchor", "near"))
        new_anchor = np.append(a[0] != anchor, a[1:] != a[:-1])
        new = new_anchor | np.append(n[0] != near, n[1:] != n[:-1])
        further = new & ~new_anchor
        run = np.cumsum(new_anchor)
        several = np.bincount(run, further, run[-1] + 1) > 0
        gone = a < 0
        look = (further | (new_anchor & several[run])) & ~gone
        columns = ["anchor", "key", "start", "windows"]
        if waiting is not None and several[0]:
            yield waiting
            waiting = None
        if new_anchor.any():
            leader = int(np.flatnonzero(new_anchor)[-1])
            waiting = None if several[run[-1]] or gone[leader] else batch.select(columns).slice(leader, 1)
        anchor, near = a[-1], n[-1]
        chosen = np.flatnonzero(look | ~new | gone)
        out = batch.select(columns).take(pa.array(chosen))
        marked = pa.array(a[chosen], mask=~look[chosen])
        yield pa.RecordBatch.from_arrays([marked, *(out.column(c) for c in columns[1:])], columns)


def shared_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For texts in order of place, the starts of their windows that stand earlier.

    Only stretches of windows whose hash occurs twice go into the suffix array, and
    equal stretches go once: each later copy repeats the first as a whole.
    """
    found: list[list[np.ndarray]] = [[] for _ in texts]
    stretches = [(i, 0, text) for i, text in enumerate(texts)]
    while stretches:
        data = np.frombuffer(b"".join([s[2] for s in stretches]), np.uint8)
        sizes = np.fromiter((len(s[2]) for s in stretches), np.int64, len(stretches))
        offsets = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(stretches)), counts)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[owner]
        _, which, times = np.unique(_window_hashes(data, at, length), return_inverse=True, return_counts=True)
        again = times[which] > 1
        edge = np.diff(np.concatenate([[False], again, [False]]).astype(np.int8))
        cut = np.append(False, owner[1:] != owner[:-1]) & again & np.append(False, again[:-1])
        begins = np.union1d(np.flatnonzero(edge == 1), np.flatnonzero(cut))
        ends = np.union1d(np.flatnonzero(edge == -1), np.flatnonzero(cut))
        kept: dict[bytes, tuple] = {}
        for b, e in zip(begins.tolist(), ends.tolist()):
            i, start, text = stretches[owner[b]]
            low = int(at[b] - offsets[owner[b]])
            part = text[low : low + e - b + length - 1]
            if part in kept:
                found[i].append(np.arange(start + low, start + low + e - b))
            else:
                kept[part] = (i, start + low, part)
        smaller = sum(map(len, kept)) < 0.9 * len(data)
        stretches = list(kept.values())
        if not smaller:
            break
    for (i, start, _), windows in zip(stretches, repeated_windows([s[2] for s in stretches], length)):
        found[i].append(windows + start)
    return [np.unique(np.concatenate(f)) if f else np.zeros(0, np.int64) for f in found]


def _window_hashes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the windows at the ascending starts ``at``, a block at a time."""
    out = []
    for low in range(0, len(data), BLOCK_BYTES):
        some = at[np.searchsorted(at, low) : np.searchsorted(at, low + BLOCK_BYTES)] - low
        out.append(run_hashes(running_sums(data[low : low + BLOCK_BYTES + length]), some, some + length))
    return mix(np.concatenate(out)) if out else np.zeros(0, np.uint64)


@gives_back
def split_crowded(batches, length: int):
    """Rows (anchor, other, key, start, windows, text): of a crowded anchor one for each window, without text.

    Such a window has its own two hashes as ``anchor`` and ``other``.  Windows that
    stand earlier in the same block are settled here: they come in runs that give
    their number as ``windows``, which is 0 for all other rows.
    """
    names = ["anchor", "other", "key", "start", "windows", "text"]

    def windows(rows: pa.RecordBatch):
        keys, starts, texts = (rows.column(c).to_pylist() for c in ("key", "start", "text"))
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = within + (np.cumsum(sizes) - sizes)[owner]
        one, two = _window_hashes(data, at, length), _window_hashes(SECOND_CODES[data], at, length)
        place = np.empty(len(texts), np.int64)
        place[sorted(range(len(texts)), key=lambda k: (keys[k], starts[k]))] = np.arange(len(texts))
        order = np.lexsort((within, place[owner], two, one))
        again = np.zeros(len(owner), bool)
        again[order[1:]] = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
        # A run of settled windows is one row, under a number of its own.
        begins = again & ~np.append(False, again[:-1] & (owner[1:] == owner[:-1]))
        number = np.bincount(np.cumsum(begins)[again] - 1, minlength=int(begins.sum()))
        one[begins] = mix(one[begins] + np.flatnonzero(begins).astype(np.uint64))
        settled = np.zeros(len(owner), np.int32)
        settled[begins] = number
        sent = np.flatnonzero(begins | ~again)
        return pa.RecordBatch.from_arrays(
            [pa.array(one[sent].view(np.int64)), pa.array(two[sent].view(np.int64)), rows.column("key").take(pa.array(owner[sent])),
             pa.array(np.array(starts, np.int64)[owner[sent]] + within[sent]), pa.array(settled[sent]), pa.nulls(len(sent), pa.binary())], names)

    for batch in batches:
        crowded = batch.column("crowded")
        whole = batch.filter(pc.invert(crowded))
        yield pa.RecordBatch.from_arrays(
            [whole.column("anchor"), pa.array(np.zeros(whole.num_rows, np.int64)), whole.column("key"), whole.column("start"), pa.array(np.zeros(whole.num_rows, np.int32)), whole.column("text")], names)
        split = batch.filter(crowded)
        step = max(1, BLOCK_BYTES // (2 * length))
        for low in range(0, split.num_rows, step):
            yield windows(split.slice(low, step))


@gives_back
def compare_texts(batches, length: int):
    """Removed windows (key, start, windows), from the rows of ``split_crowded`` in order of anchor, other and place."""
    def rows(held: list[tuple]):
        held.sort(key=lambda r: (r[1], r[2]))
        out = []
        for (_, key, start, _), windows in zip(held, shared_windows([r[3] for r in held], length)):
            for run in np.split(windows, np.flatnonzero(np.diff(windows) > 1) + 1):
                if len(run):
                    out.append((key, start + int(run[0]), len(run)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), (None, pa.int64(), pa.int32()))], ["key", "start", "windows"])

    held, size, anchor = [], 0, None
    window = (None, None)
    for batch in batches:
        single = pc.is_null(batch.column("text"))
        hashed = batch.filter(single)
        if hashed.num_rows:
            # The first row of a window stays, and every later one goes.
            one, two, number = (hashed.column(c).to_numpy() for c in ("anchor", "other", "windows"))
            again = np.append((one[0], two[0]) == window, (one[1:] == one[:-1]) & (two[1:] == two[:-1]))
            window = (one[-1], two[-1])
            gone = pa.array(again | (number > 0))
            yield pa.RecordBatch.from_arrays([hashed.column("key"), hashed.column("start"), pa.array(np.maximum(number, 1))], ["key", "start", "windows"]).filter(gone)
        texts = batch.filter(pc.invert(single))
        for row in zip(*(texts.column(c).to_pylist() for c in ("anchor", "key", "start", "text"))):
            if size >= SUFFIX_BYTES and row[0] != anchor:
                yield from rows(held)
                held, size = [], 0
            anchor = row[0]
            held.append(row)
            size += len(row[3])
    yield from rows(held)


def unclear_texts(documents: DataFrame, unclear: DataFrame, length: int, key_column: str, text_column: str) -> DataFrame:
    """The rows to look into with their ``text``, and whether their anchor is ``crowded``: has more text than a suffix array takes."""
    size = F.sum(F.col("windows") + F.lit(length - 1))
    # Each has SUFFIX_BYTES of text at least, so there are few.
    crowded = unclear.groupBy("anchor").agg(size.alias("size")).filter(F.col("size") > SUFFIX_BYTES).select("anchor", F.lit(True).alias("crowded"))
    marked = unclear.join(F.broadcast(crowded), "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    places = marked.groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("places"))
    found = documents.select(key_column, text_column).join(places, F.col(key_column) == F.col("key"))
    places = found.select("key", F.col(text_column).alias("text"), F.explode("places").alias("place"))
    text = F.expr(f"substring(cast(text as binary), cast(place.start + 1 as int), place.windows + {length - 1})")
    return places.select("place.anchor", "place.crowded", "key", "place.start", text.alias("text"))


def repeated_spans(documents: DataFrame, length: int, key_column: str, text_column: str) -> DataFrame:
    """Windows to remove from the documents: ``key``, first ``start`` and number of ``windows``."""
    key = documents.schema[key_column].dataType.simpleString()
    rows = documents.select(F.col(key_column).alias("key"), F.col(text_column).alias("text")).mapInArrow(lambda batches: anchor_rows(batches, length), f"anchor long, near long, key {key}, start long, windows int")
    ordered = rows.repartition("anchor").sortWithinPartitions("anchor", "near", "key", "start")
    compared = reliable_checkpoint(ordered.mapInArrow(compare_neighbourhoods, f"anchor long, key {key}, start long, windows int"))
    texts = unclear_texts(documents, compared.filter("anchor is not null"), length, key_column, text_column)
    split = texts.mapInArrow(lambda batches: split_crowded(batches, length), f"anchor long, other long, key {key}, start long, windows int, text binary")
    shared = split.repartition("anchor").sortWithinPartitions("anchor", "other", "key", "start").mapInArrow(lambda batches: compare_texts(batches, length), f"key {key}, start long, windows int")
    return compared.filter("anchor is null").select("key", "start", "windows").unionByName(shared)


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the spans (start, end), and the spans with overlapping and touching ones joined."""
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    edges = [0, *(x for span in joined for x in span), len(text)]
    return b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]), [tuple(s) for s in joined]


def whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The span of UTF-8 text, widened to the characters that it cuts through."""
    inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
    while start and inside(start):
        start -= 1
    while inside(end):
        end += 1
    return start, end


def remove_repeats(df: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text", characters: bool = False) -> DataFrame:
    """Add ``kept`` (the remaining bytes) and ``removed`` (spans of start and end, in bytes) to every row.

    With ``characters``, a character of which any byte is removed goes as a whole.
    Rows without a key are returned whole and are compared with nothing.
    """
    kept = [c for c in df.columns if c not in ("kept", "removed")]
    numbered = df.select(*[df[c].alias(f"column_{k}") for k, c in enumerate(kept)])
    columns = numbered.columns
    at, read = f"column_{kept.index(key)}", f"column_{kept.index(text)}"
    # Both joins with the texts start from these rows, so that Spark shuffles the texts once.
    documents = numbered.filter(F.col(at).isNotNull())
    spans = repeated_spans(documents, length, at, read)
    spans = spans.groupBy(F.col("key").alias("span_key")).agg(F.collect_list(F.struct("start", (F.col("start") + F.col("windows") + length - 1).alias("end"))).alias("spans"))
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*[df.schema[c] for c in kept], T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(span))])

    @gives_back
    def run(batches):
        for batch in (b.slice(low, CUT_ROWS) for b in batches for low in range(0, b.num_rows, CUT_ROWS)):
            texts, removed = [], []
            for data, found in zip(batch.column(read), batch.column("spans").to_pylist()):
                whole, places = as_bytes(data), [(s["start"], s["end"]) for s in found or ()]
                left, joined = cut(whole, [whole_characters(whole, *p) for p in places] if characters else places)
                texts.append(left)
                removed.append([{"start": a, "end": b} for a, b in joined])
            kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.binary()), pa.array(removed, kinds)], [*kept, "kept", "removed"])

    joined = documents.join(spans, F.col(at) == F.col("span_key"), "left").drop("span_key")
    return joined.unionByName(numbered.filter(F.col(at).isNull()), allowMissingColumns=True).mapInArrow(run, schema)


def as_bytes(text) -> bytes:
    """The UTF-8 bytes of an Arrow string (null: empty)."""
    return text.as_buffer().to_pybytes() if text.is_valid else b""
