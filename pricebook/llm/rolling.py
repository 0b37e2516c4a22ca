"""Hashes of many runs of one sequence at once, from running sums.

The hash of a run is a polynomial of its numbers modulo 2**64.  Its base is odd
and so has an inverse, which moves a difference of two running sums to the
run's own start.
"""

from __future__ import annotations

import numpy as np

#: Longest sequence whose runs can be hashed.
LONGEST = 1 << 21
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_tables: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of a base, ``count`` or more; the table is kept and is no longer than sequences have needed yet."""
    if count >= len(_tables.get(base, ())):
        _tables[base] = np.cumprod(np.append(np.uint64(1), np.full(count + count // 8, base, np.uint64)), dtype=np.uint64)
    return _tables[base]


def running_sums(numbers: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(numbers) + 1, np.uint64)
    np.cumsum((numbers.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(numbers))[: len(numbers)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``starts[i]:ends[i]`` of the summed sequence."""
    return (sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences of hashes over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))
