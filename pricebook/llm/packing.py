"""Packing tokenised documents into training sequences of a fixed number of tokens.

Every document is cut into pieces of the sequence length, and its rest joins
the shorter documents.  Those are packed by Karmarkar-Karp differencing: each
starts as a partition of its own into all windows, and the two partitions with
the largest imbalances are merged, full windows against empty ones, until one
is left whose windows are nearly equal.  If one of them exceeds the capacity,
the number of windows rises and the merge starts again.

Packing is done within the tasks that read the documents, in groups of a
bounded number of tokens, so nothing is shuffled and a lost task gives the same
sequences again.  Null texts count as empty; an empty document is its end
token alone.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricebook.llm.bpe import codec, read_vocabulary, text_blocks
from pricebook.llm.memory import gives_back

#: Windows that one round of differencing fills at least, while documents last; at most twice as many.
GROUP_WINDOWS = 64
#: A group closes where its windows would be this full, so that they are neither padded much nor exceeded.
FULL = 0.992, 0.996
#: The rest of a document is cut into pieces of at most this part of a sequence, so that windows can be levelled.
PIECES_PER_WINDOW = 8
#: Sequence ids are the task's number times this, plus the sequence's number in the task.
IDS_PER_TASK = 1 << 36


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items into ``windows`` lists of nearly equal total size (largest differencing first)."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, i, sums, [()] * (windows - 1) + [(i,)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, members = heapq.heappop(heap)
        _, _, others, their = heapq.heappop(heap)
        both = sums + others[::-1]
        rank = np.argsort(both, kind="stable")
        joined = [(a, b) if a and b else a or b for a, b in zip(members, reversed(their))]
        both = both[rank]
        heapq.heappush(heap, (int(both[0] - both[-1]), order, both - both[0], [joined[k] for k in rank.tolist()]))
    return [_flat(tree) for tree in heap[0][3]] if heap else [[] for _ in range(windows)]


def _flat(tree: tuple) -> list[int]:
    """The items of nested pairs, in ascending order."""
    found, open_ = [], [tree]
    while open_:
        for x in open_.pop():
            found.append(x) if isinstance(x, int) else open_.append(x)
    return sorted(found)


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Deal items, none above ``capacity``, into as few nearly equal windows as hold them."""
    windows = -(-sum(sizes) // capacity)
    while sizes:
        dealt = differencing(sizes, windows)
        largest = max(sum(sizes[i] for i in window) for window in dealt)
        if largest <= capacity:
            return [w for w in dealt if w]
        windows += max(1, windows * (largest - capacity) // (2 * capacity))
    return []


def cuts(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences first, then its rest in small ones."""
    full, rest = divmod(tokens, capacity)
    small = max(1, capacity // PIECES_PER_WINDOW)
    return [capacity] * full + [small] * (rest // small) + [rest % small] * (rest % small > 0)


class Packer:
    """Turns documents, one after the other, into rows of packed pieces."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: list[tuple] = []
        self.tokens = 0

    def add(self, key, ids: bytes):
        """Rows of the sequences that this document completes."""
        total, start = len(ids) // 4, 0
        for length in cuts(total, self.capacity):
            piece = (key, start, length, ids[4 * start : 4 * (start + length)], total)
            start += length
            if length == self.capacity:
                yield from self._sequence([piece])
            else:
                self.waiting.append(piece)
                self.tokens += length
        windows = -(-self.tokens // self.capacity)
        if windows > GROUP_WINDOWS and (FULL[0] <= self.tokens / (windows * self.capacity) <= FULL[1] or windows >= 2 * GROUP_WINDOWS):
            yield from self.close()

    def close(self):
        """Rows of the pieces that still wait."""
        for window in pack([piece[2] for piece in self.waiting], self.capacity):
            yield from self._sequence([self.waiting[i] for i in window])
        self.waiting, self.tokens = [], 0

    def _sequence(self, pieces: list[tuple]):
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_id, offset)
            offset += piece[2]
        self.next_id += 1


def pack_documents(df: DataFrame, vocabulary_path: str, capacity: int = 4096, end_token: int = 2,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``capacity`` tokens.

    One row per piece: the document's key, ``start`` (its tokens before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (all its tokens, the end token included), ``sequence_id`` and ``offset`` in
    the sequence.  Repeated rows are documents of their own; other columns are
    not read.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    source = df.select(df[key].alias("key"), df[text].alias("text"))
    schema = T.StructType([
        T.StructField(key, source.schema["key"].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])
    end = np.array([end_token], "<u4").tobytes()

    @gives_back
    def run(batches):
        bpe = codec(vocabulary.value)
        packer = Packer(capacity, TaskContext.get().partitionId() * IDS_PER_TASK)
        kind = None
        for batch in batches:
            kind = batch.schema.field("key").type
            for part, texts in text_blocks(batch, "text"):
                rows = [row for k, ids in zip(part.column("key").to_pylist(), bpe.encode(texts)) for row in packer.add(k, ids + end)]
                if rows:
                    yield _batch(rows, kind, schema.names)
        if rows := list(packer.close()):
            yield _batch(rows, kind, schema.names)

    return source.mapInArrow(run, schema)


def _batch(rows: list[tuple], key: pa.DataType, names: list[str]) -> pa.RecordBatch:
    kinds = [key, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)
