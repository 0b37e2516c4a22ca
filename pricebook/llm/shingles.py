"""Sets of word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

from pricebook.llm.rolling import LONGEST, mix, run_hashes, running_sums

#: Texts per call at most; the bits that number them are taken from the hashes.
MOST_TEXTS = 1 << 12
HASH_BITS = 52
_BYTES = np.arange(256)
SPACES = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of a text given as bytes; A-Z count as a-z.

    Words of more than LONGEST bytes are hashed in parts of that size.
    """
    inside = np.concatenate([[False], ~SPACES[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = int(np.searchsorted(ends, low + LONGEST, side="right"))
        if upto > done:
            sums = running_sums(LOWERED[data[low : ends[upto - 1]]])
            hashes[done:upto] = mix(run_hashes(sums, starts[done:upto] - low, ends[done:upto] - low))
        else:
            upto, total = done + 1, np.zeros(1, np.uint64)
            for at in range(low, ends[done], LONGEST):
                sums = running_sums(LOWERED[data[at : min(at + LONGEST, ends[done])]])
                total = mix(total + run_hashes(sums, np.array([0]), np.array([len(sums) - 1])))
            hashes[done] = total[0]
        done = upto
    return hashes, starts


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of up to MOST_TEXTS texts: their hashes, ascending within each text, and how many each text has.

    A text with fewer words has one shingle of all of them, one without words none.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    hashes, starts = word_hashes(data)
    text = np.searchsorted(np.cumsum(sizes), starts, side="right")
    counts = np.bincount(text, minlength=len(texts))
    before = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    first = before <= np.maximum(counts[text] - words, 0)
    at = np.flatnonzero(first)
    total = np.zeros(len(at), np.uint64)
    for k in range(words):
        there = before[at] + k < counts[text[at]]
        total = mix(total + np.where(there, hashes[np.minimum(at + k, len(hashes) - 1)], np.uint64(k)))
    keys = np.sort((text[at].astype(np.uint64) << np.uint64(HASH_BITS)) | (total >> np.uint64(64 - HASH_BITS)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    return keys & np.uint64((1 << HASH_BITS) - 1), np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(texts))
