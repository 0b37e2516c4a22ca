"""Near duplicates by a Hamming join of min-hash signatures.

A text's signature holds, for each of 50 hash functions, 16 bits of the smallest
hash among its word n-grams.  Two texts differ in each place with a probability
of one minus their Jaccard similarity.  The 50 places are cut into 10 chunks of
5.  Signatures that differ in at most 19 places have a chunk with one error at
most, so every signature is filed under each chunk with each of its places left
out, and all such pairs meet.  (Pairs with more errors mostly meet too: of pairs
with a similarity of exactly 0.8, about two in a million do not.)
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.linking import link_filed
from pricebook.llm.rolling import mix

CHUNKS, CHUNK_PLACES = 10, 5
PLACES = CHUNKS * CHUNK_PLACES
#: Odd factors that make the hash functions.
FACTORS = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of 16-bit values for each set; ``starts`` are the places of the sets' first hashes."""
    spread, out = mix(hashes), np.empty((len(starts), PLACES), np.uint64)
    for place, factor in enumerate(FACTORS):
        out[:, place] = np.minimum.reduceat((spread * factor) >> np.uint64(16), starts)
    return mix(out) >> np.uint64(48)


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """For each signature, a key for every chunk with every one of its places left out."""
    keys = np.empty(signature.shape, np.uint64)
    for left_out in range(PLACES):
        first = left_out - left_out % CHUNK_PLACES
        others = np.zeros(len(signature), np.uint64)
        for place in range(first, first + CHUNK_PLACES):
            if place != left_out:  # four places of 16 bits fill a number
                others = (others << np.uint64(16)) | signature[:, place]
        keys[:, left_out] = mix(mix(others) + np.uint64(left_out))
    return keys


def chunk_files(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunk keys of sets, one set after the other, and how many each has."""
    keys = chunk_keys(signatures(hashes, np.cumsum(sizes) - sizes))
    return keys.ravel(), np.full(len(sizes), PLACES)


def near_duplicates(df: DataFrame, percent: int = 80, words: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` (the smallest key reachable over similar texts), ``kept``.

    ``kept`` marks the document of each component that stays, the one with the
    smallest key.  Keys must be unique.  Documents without words are components
    of their own.
    """
    return link_filed(df, chunk_files, percent, words, key, text).withColumn("kept", F.col(key) == F.col("component_id"))
