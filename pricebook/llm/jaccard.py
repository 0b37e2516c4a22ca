"""Texts whose sets of word n-grams have a Jaccard similarity of at least a given percentage.

The universe of n-gram hashes is cut into equal segments, the more the larger a
set is; sets of one size band share the cut, and sets near the upper end of a
band are filed in the next one too.  Two similar sets of size s differ in at
most H(s) n-grams, so they differ in at most H(s) segments: of any order of
segments that both share, the first H(s) + 1 of each have one in common.  The
order is by cost: a first pass counts the contents of all segments in a fixed number
of buckets, and the rarest come first, so a passage that many texts quote files none
of them as long as they have enough text of their own.  (Filing the neighbourhoods of a segment with one n-gram deleted
would halve the segments, but costs a row per n-gram; by this cost whole
segments are always cheaper at similarities above one half.)

A set could only be missed if its n-grams crowd into fewer than H(s) + 1 segments,
which happens to fewer than one small set in ten million.

Texts that are null or hold no word have no n-grams and are linked with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.linking import link_filed, text_blocks
from pricebook.llm.memory import gives_back
from pricebook.llm.rolling import mix
from pricebook.llm.shingles import HASH_BITS, MOST_TEXTS, shingle_sets

#: The lowest size band ends at this many n-grams; each next one at twice as many.
FIRST_BAND = 256
#: Segments for each one that similar sets of a band's largest size may differ in: enough that the filled ones suffice.
SPARE_SEGMENTS = 1.42
LOWEST_PERCENT = 70
#: Segment contents are counted in this many buckets (as a power of two), at every size of the corpus.
COUNT_BITS = 18


def most_different(size: np.ndarray, percent: int) -> np.ndarray:
    """Most n-grams in which a set of this size can differ from a similar one, whichever is larger."""
    return size * (100 - percent) // percent


def filled_segments(hashes: np.ndarray, sizes: np.ndarray, percent: int):
    """Hashed contents of the filled segments of non-empty sets, and the number of each one's set, for both bands of a set.

    ``hashes`` ascend within each set.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    band = np.maximum(np.ceil(np.log2((sizes + 1) / FIRST_BAND)).astype(np.int64), 0)
    upper = FIRST_BAND << band
    segments = int(np.ceil(SPARE_SEGMENTS * FIRST_BAND * (100 - percent) / percent))
    mixed = mix(hashes)
    for up in (0, 1):
        # A set can only be similar to one of the next band if that band's smallest size is near enough.
        filed = (most_different(sizes, percent) > 0) & ((up == 0) | (100 * sizes >= percent * upper))
        level = band + up
        chosen = filed[owner]
        own, h = owner[chosen], hashes[chosen]
        if not len(h):
            continue
        segment = ((h >> np.uint64(HASH_BITS - 32)) * (segments << level)[own].astype(np.uint64)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, (segment[1:] != segment[:-1]) | (own[1:] != own[:-1])))
        yield mix(np.add.reduceat(mixed[chosen], starts) + level[own[starts]].astype(np.uint64)), own[starts]


def buckets(contents: np.ndarray) -> np.ndarray:
    return (contents >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def segment_keys(hashes: np.ndarray, sizes: np.ndarray, percent: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which non-empty sets are filed, and the number of each key's set.

    ``ranks`` orders the buckets of contents, the rarest first.
    """
    need = most_different(sizes, percent) + 1
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for content, of in filled_segments(hashes, sizes, percent):
        low = np.uint64(64 - COUNT_BITS - MOST_TEXTS.bit_length() + 1)
        rank = ranks[buckets(content)].astype(np.uint64)
        order = np.argsort((((of.astype(np.uint64) << np.uint64(COUNT_BITS)) | rank) << low) | (content & ((np.uint64(1) << low) - np.uint64(1))))
        counts = np.bincount(of, minlength=len(sizes))
        place = np.arange(len(of)) - (np.cumsum(counts) - counts)[of[order]]
        first = order[place < need[of[order]]]
        keys.append(content[first])
        owners.append(of[first])
    return np.concatenate(keys), np.concatenate(owners)


def bucket_ranks(source: DataFrame, percent: int, words: int) -> np.ndarray:
    """The place of each bucket when those with the fewest segments of all texts come first."""
    @gives_back
    def count(batches):
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for _, texts in text_blocks(batches):
            hashes, sizes = shingle_sets(texts, words)
            for content, _ in filled_segments(hashes, sizes[sizes > 0], percent):
                total += np.bincount(buckets(content), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], ["bucket", "n"])

    found = source.select("key", "text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << COUNT_BITS, np.int64)
    total[found["bucket"]] = found["n"]
    ranks = np.empty(len(total), np.int64)
    ranks[np.argsort(total, kind="stable")] = np.arange(len(total))
    return ranks


def link_similar(df: DataFrame, percent: int = 80, words: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable over similar texts.

    Keys must be unique.  Documents without words are components of their own.
    ``percent`` is 70 at least: below, a set has too few segments to be found by.
    """
    if percent < LOWEST_PERCENT:
        raise ValueError(f"percent must be {LOWEST_PERCENT} or more")
    source = df.select(df[key].alias("key"), df[text].cast("binary").alias("text"))
    ranks = df.sparkSession.sparkContext.broadcast(bucket_ranks(source, percent, words))

    def segment_files(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, owners = segment_keys(hashes, sizes, percent, ranks.value)
        return keys[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(sizes))

    return link_filed(df, segment_files, percent, words, key, text)
