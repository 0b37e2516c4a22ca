"""Stretches of a text that repeat one group of words over and over.

A run is a stretch of words with a period q (words q apart are equal) that
is at least two periods and 12 words long and that no neighbouring word extends.

The words of many texts are compressed by Re-Pair: pairs of neighbours that
occur more than once become symbols, the more frequent ones first, until no
pair repeats; what is left of each text is halved into a tree.  Every run has a
smallest symbol that holds it, and there it crosses the boundary of the
symbol's two parts.  So runs are looked for around that one boundary, once for
each different symbol, and then copied to every place where the symbol occurs.
Pieces of longer runs, and periods that are multiples of a shorter one, drop out
at the end.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricebook.llm.rolling import BASE

#: Fewest words of a run.
SHORTEST_RUN = 12
#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
RUNS = "array<struct<start:long,length:long,period:long>>"


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2 ** bits powers of an odd base modulo 2 ** 64, and their inverses."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, b, np.uint64)), dtype=np.uint64) for b in (BASE, pow(BASE, -1, 2**64)))


class Words:
    """Numbered words of a block, and how far its parts agree."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        power, self.inverse = powers(max(int(len(ids)).bit_length(), 18))
        self.sums = np.zeros(len(ids) + 1, np.uint64)
        np.cumsum((ids.astype(np.uint64) + np.uint64(1)) * power[: len(ids)], out=self.sums[1:])

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def agree(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are equal, at most ``most``; with step -1, how many before them."""
        n = np.zeros(len(a), np.int64)
        for bit in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
            fits = np.flatnonzero(n + (1 << bit) <= most)
            x, y = a[fits] + step * n[fits], b[fits] + step * n[fits]
            if step > 0:
                same = self._hash(x, x + (1 << bit)) == self._hash(y, y + (1 << bit))
            else:
                same = self._hash(x - (1 << bit), x) == self._hash(y - (1 << bit), y)
            n[fits[same]] += 1 << bit
        return n

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        last = len(self.ids) - 1
        return self.ids[np.clip(a, 0, last)] == self.ids[np.clip(b, 0, last)]


def crossing_runs(words: Words, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs over the boundary ``middle`` of each stretch ``low:high``, as far as the stretch goes: its number, start, end and period.

    A run of two periods over a boundary repeats the word behind the boundary one period before or after it.
    """
    reach = (high - low) // 2
    first, last = np.maximum(low, middle - reach), np.minimum(high, middle + reach + 1)
    size = last - first
    of = np.repeat(np.arange(len(low)), size)
    other = np.arange(len(of)) - np.repeat(np.cumsum(size) - size - first, size)
    again = np.flatnonzero((words.ids[other] == np.repeat(words.ids[middle], size)) & (other != np.repeat(middle, size)))
    of, other = of[again], other[again]
    at, period = np.minimum(other, middle[of]), np.abs(other - middle[of])
    # At least six words in a row equal those a period later, so one of these pairs does on either side.
    before, after = words.same(at - 1, at - 1 + period), words.same(at + 1, at + 1 + period)
    near = np.flatnonzero(before & (after | words.same(at - 2, at - 2 + period)) | after & words.same(at + 2, at + 2 + period))
    of, at, period = of[near], at[near], period[near]
    start = at - words.agree(at, at + period, at - low[of], -1)
    end = at + period + words.agree(at, at + period, high[of] - at - period, 1)
    long = end - start >= np.maximum(SHORTEST_RUN, 2 * period)
    return _shortest_period(of[long], start[long], end[long], period[long])


def _shortest_period(of, start, end, period):
    """Each stretch once, with its shortest period."""
    order = np.lexsort((period, end, start, of))
    of, start, end, period = of[order], start[order], end[order], period[order]
    new = np.append(True, (of[1:] != of[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(of)]
    return of[new], start[new], end[new], period[new]


def repeated_pairs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs to replace, none overlapping, and each one's number: pairs that repeat and beat their neighbours in frequency."""
    _, number, counts = np.unique(symbols[:-1] * (symbols.max(initial=0) + 1) + symbols[1:], return_inverse=True, return_counts=True)
    weight = np.where(counts > 1, counts * len(counts) + np.arange(len(counts)), 0)[number]
    around = np.concatenate([[0], weight, [0]])
    chosen = np.flatnonzero((weight > 0) & (weight >= around[:-2]) & (weight >= around[2:]))
    # A pair of equal symbols can overlap itself: of such a row, every other place counts.
    begins = np.append(True, np.diff(chosen) > 1)[: len(chosen)]
    place = np.arange(len(chosen))
    chosen = chosen[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
    return chosen, number[chosen]


def halved(owner: np.ndarray) -> np.ndarray:
    """Every other symbol of each text that has another one behind it."""
    begins = np.append(True, owner[1:] != owner[:-1])
    place = np.arange(len(owner))
    even = (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
    return np.flatnonzero(even[:-1] & (owner[1:] == owner[:-1]))


def find_runs(ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs of a block of numbered words, by start and period; ``owner`` numbers each word's text, ascending."""
    words = Words(ids)
    symbols, starts, texts = ids.astype(np.int64), np.arange(len(ids)), owner
    # Pairs over the end of a text never repeat: its last word is a symbol of its own there.
    ends = np.flatnonzero(np.append(owner[1:] != owner[:-1], True)[: len(ids)])
    symbols[ends] = symbols.max(initial=0) + 1 + np.arange(len(ends))
    found = [(np.zeros(0, np.int64),) * 3]
    compress = True
    while len(symbols) > 1:
        at, number = repeated_pairs(symbols) if compress else (halved(texts), None)
        if not len(at):
            if not compress:
                break
            compress = False
            continue
        if number is None:
            number = np.arange(len(at))
        low, middle, high = starts[at], starts[at + 1], np.append(starts, len(ids))[at + 2]
        _, sample, rule = np.unique(number, return_index=True, return_inverse=True)
        sample = sample[(high - low)[sample] >= SHORTEST_RUN]
        if len(sample):
            of, start, end, period = crossing_runs(words, low[sample], middle[sample], high[sample])
            if len(of):
                # Each symbol's runs go to all its places.
                order = np.argsort(rule, kind="stable")
                counts = np.bincount(rule)
                mine = rule[sample[of]]
                n = counts[mine]
                place = order[np.repeat((np.cumsum(counts) - counts)[mine], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
                shift = low[place] - np.repeat(low[sample[of]], n)
                found.append((np.repeat(start, n) + shift, np.repeat(end, n) + shift, np.repeat(period, n)))
        if compress:
            symbols[at] = symbols.max() + 1 + rule
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, starts, texts = symbols[stay], starts[stay], texts[stay]
    start, end, period = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reached = np.maximum.accumulate(period * (len(ids) + 1) + end)
    whole = np.append(True, (period * (len(ids) + 1) + end)[1:] > reached[:-1])[: len(start)]
    _, start, end, period = _shortest_period(np.zeros(whole.sum(), np.int64), start[whole], end[whole], period[whole])
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _blocks(batches):
    """Keys and texts as lists of words (bytes between ASCII white space), about BLOCK_BYTES at a time."""
    keys, texts, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column("key"), batch.column("text")):
            keys.append(key.as_py())
            content = text.as_py() or b""
            texts.append(content.split())
            held += len(content)
            if held >= BLOCK_BYTES:
                yield keys, texts
                keys, texts, held = [], [], 0
    if keys:
        yield keys, texts


def _describe(batches):
    for keys, texts in _blocks(batches):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        edges = np.append(0, np.cumsum(sizes))
        ids = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
        start, end, period = find_runs(ids, np.repeat(np.arange(len(texts)), sizes))
        change = np.zeros(len(ids) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        kept = np.cumsum(change)[:-1] == 0
        text = np.searchsorted(edges, start, side="right") - 1
        collapsed = []
        for i, own in enumerate(texts):
            stays = kept[edges[i] : edges[i + 1]]
            collapsed.append(b" ".join(own if stays.all() else [own[k] for k in np.flatnonzero(stays).tolist()]))
        runs = pa.StructArray.from_arrays([pa.array(start - edges[text]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
        ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.ListArray.from_arrays(ends, runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                         ["key", "runs", "collapsed"])


def periodic_runs(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``runs`` (first word, length and shortest period in words) and its ``collapsed`` text.

    Words are what lies between ASCII white space, told apart by case.  Runs come by start, then period.  The
    collapsed text keeps of every run the first period only, and one space between words.  Null and empty texts
    have no runs and an empty collapsed text.  Rows are kept as they are, repeated keys included.
    """
    source = df.select(df[key].alias("key"), df[text].cast("binary").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(_describe, f"key {kind}, runs {RUNS}, collapsed string").withColumnRenamed("key", key)
