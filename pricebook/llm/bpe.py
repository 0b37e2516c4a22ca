"""Byte-pair encoding and decoding of whole texts with a public word-level vocabulary.

The vocabulary file is the JSON of a BPE tokenizer with an end-of-word suffix
and byte-level symbols.  Merging keeps, for every short word, one contiguous
row of parts and one of the ranks of neighbouring parts: the smallest rank is
scanned for, its boundary deleted and the ranks on both sides refreshed.  Many
words are merged at once, a row of a numpy matrix each.  Words of a text are
looked up in a bounded table first, so frequent words are merged once per
worker.

Null texts count as empty and have no ids.  The result of a text depends on
nothing but that text.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pricebook.llm.rolling import LONGEST, run_hashes, running_sums

#: Longest word, in bytes, that is merged in matrix rows; longer ones use a heap.
SHORT_WORD = 48
#: A worker remembers the ids of at most 2 ** SLOT_BITS words.
SLOT_BITS = 19
#: Texts are handled in blocks of about this many characters.
BLOCK_CHARS = 1_000_000
#: Characters encoded at once, about; each takes some 100 bytes on the way.
ENCODED_CHARS = 1 << 18

NO_MERGE = np.iinfo(np.int32).max
# Below this code point every Unicode version agrees on letters and numbers.
SETTLED = 0x530
LETTER, NUMBER, SPACE, OTHER = range(4)


def _kinds() -> np.ndarray:
    """The kind of each code point below SETTLED: the vocabulary splits words where the kind changes."""
    chars = list(map(chr, range(SETTLED)))
    return np.array([SPACE if regex.match(r"\s", c) else {"L": LETTER, "N": NUMBER}.get(unicodedata.category(c)[0], OTHER) for c in chars], np.uint8)


KINDS = _kinds()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file, given as its JSON text."""

    def __init__(self, vocabulary_json: str):
        config = json.loads(vocabulary_json)
        model = config["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.library = Tokenizer.from_str(vocabulary_json)
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        symbols = byte_symbols()
        self.byte_of = {s: b for b, s in enumerate(symbols)}
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + suffix] for s in symbols], np.int32)
        pairs = np.array([(vocab[a] << 16) | vocab[b] for a, b in model["merges"]], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.pair_ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int32)
        # Ranks of pairs of single bytes, straight by their ids; the last row and column stand for a missing part.
        singles = 1 + int(max(self.inner.max(), self.last.max()))
        left, right = np.divmod(pairs, 1 << 16)
        both = (left < singles) & (right < singles)
        self.single_ranks = np.full((singles + 1, singles + 1), NO_MERGE, np.int32)
        self.single_ranks[left[both], right[both]] = np.flatnonzero(both)
        self.ranks = dict(zip(pairs.tolist(), range(len(pairs))))
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        # Known words: a slot for each hash's first bits holds the hash and the place of the word's ids.
        self.keys, self.places = np.zeros(1 << SLOT_BITS, np.uint64), np.full(1 << SLOT_BITS, -1, np.int32)
        self.counts, self.offsets, self.ids, self.stay = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, "<u4"), 0

    # --- merging ---------------------------------------------------------------------------

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of parts; NO_MERGE where no merge is listed or a part is missing (-1)."""
        keys = (left.astype(np.int64) << 16) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (right >= 0) & (left >= 0), self.pair_ranks[at], NO_MERGE)

    def _merge_rows(self, parts: np.ndarray) -> None:
        """Merge each row of parts (padded with -1 at the right) in place."""
        ranks = np.full(parts.shape, NO_MERGE, np.int32)
        ranks[:, :-1] = self.single_ranks[parts[:, :-1], parts[:, 1:]]
        live, work = np.arange(len(parts)), parts.copy()
        column = np.arange(parts.shape[1])
        while len(live):
            at = ranks.argmin(1)
            row = np.arange(len(live))
            best = ranks[row, at]
            if (ended := best == NO_MERGE).any():
                parts[live[ended]] = work[ended]
                keep = ~ended
                live, work, ranks, at, best = live[keep], work[keep], ranks[keep], at[keep], best[keep]
                row = row[: len(live)]
                if not len(live):
                    break
            work[row, at] = self.merged[best]
            behind = column[:-1] > at[:, None]
            np.copyto(work[:, :-1], work[:, 1:].copy(), where=behind)
            work[:, -1] = -1
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=behind)
            ranks[:, -1] = NO_MERGE
            after = np.minimum(at + 1, parts.shape[1] - 1)
            ranks[row, at] = np.where(at + 1 < parts.shape[1], self._rank(work[row, at], work[row, after]), NO_MERGE)
            before = at > 0
            ranks[row[before], at[before] - 1] = self._rank(work[row[before], at[before] - 1], work[row[before], at[before]])

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges for one long word: a heap of ranks over linked parts, so time stays near linear."""
        parts = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get(a << 16 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (r := self.ranks.get(parts[x] << 16 | parts[y])) is not None:
                    heapq.heappush(heap, (r, x, parts[x], parts[y]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids (little-endian unsigned 32-bit) of each word, given as its bytes; none is empty."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        low = 0
        for width in (4, 8, 12, 16, 24, SHORT_WORD):
            chosen = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            for some in np.array_split(chosen, len(chosen) // 50_000 + 1):
                if not len(some):
                    continue
                n = sizes[some]
                inside = np.arange(width) < n[:, None]
                letters = np.zeros((len(some), width), np.uint8)
                letters[inside] = np.frombuffer(b"".join([words[i] for i in some.tolist()]), np.uint8)
                parts = np.where(inside, self.inner[letters], -1)
                end = (np.arange(len(some)), n - 1)
                parts[end] = self.last[letters[end]]
                self._merge_rows(parts)
                kept = parts >= 0
                ids = parts[kept].astype("<u4").tobytes()
                ends = (4 * np.cumsum(kept.sum(1))).tolist()
                start = 0
                for i, stop in zip(some.tolist(), ends):
                    out[i] = ids[start:stop]
                    start = stop
        for i in np.flatnonzero(sizes > SHORT_WORD).tolist():
            out[i] = self._merge_long(words[i])
        return out

    # --- splitting -------------------------------------------------------------------------

    def _encode_alone(self, text: str) -> bytes:
        """Ids of one text of any kind: special tokens first, then the library's normaliser and splitter."""
        found: list[bytes] = []
        start = 0
        for m in [*self.special_pattern.finditer(text), None]:
            part = text[start : m.start() if m else len(text)]
            shown = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part)) if part else []
            found += self.encode_words([bytes(map(self.byte_of.__getitem__, piece)) for piece, _ in shown])
            if m:
                found.append(np.array([self.special[m[0]]], "<u4").tobytes())
                start = m.end()
        return b"".join(found)

    def _settled(self, text: str) -> str | None:
        """The text in lower case, or None if it needs ``_encode_alone``."""
        if not text.isascii() and not unicodedata.is_normalized("NFC", text) or "<|" in text:
            return None
        lowered = text.lower() if text.isascii() else text.replace("Σ", "σ").lower()
        return lowered if text.isascii() or np.frombuffer(lowered.encode("utf-32-le", "replace"), "<u4").max() < SETTLED else None

    def _word_numbers(self, text: str, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word's ids in the table; new words are merged and added."""
        keys = run_hashes(running_sums(codes), starts, ends)
        slots = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        places = self.places[slots]
        missing = np.flatnonzero((self.keys[slots] != keys) | (places < 0))
        if not len(missing):
            return places
        fresh, first, again = np.unique(keys[missing], return_index=True, return_inverse=True)
        first = missing[first]
        ids = self.encode_words([text[i:j].encode("utf-8") for i, j in zip(starts[first].tolist(), ends[first].tolist())])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        # Words whose slot is free come first: they stay known, the others only for this block.
        free = np.flatnonzero(self.places[slots[first]] < 0)
        free = free[np.unique(slots[first[free]], return_index=True)[1]]
        order = np.append(free, np.setdiff1d(np.arange(len(fresh)), free))
        place = np.empty(len(fresh), np.int64)
        place[order] = len(self.counts) + np.arange(len(fresh))
        sizes = sizes[order]
        self.offsets = np.append(self.offsets, len(self.ids) + np.cumsum(sizes) - sizes)
        self.counts = np.append(self.counts, sizes)
        self.ids = np.append(self.ids, np.frombuffer(b"".join([ids[i] for i in order.tolist()]), "<u4"))
        self.keys[slots[first[free]]], self.places[slots[first[free]]] = fresh[free], place[free]
        self.stay = int(self.counts.size - len(fresh) + len(free))
        places[missing] = place[again]
        return places

    def _forget(self) -> None:
        """Drop the ids of words that found no free slot."""
        if self.stay < len(self.counts):
            self.ids = self.ids[: self.offsets[self.stay]]
            self.counts, self.offsets = self.counts[: self.stay], self.offsets[: self.stay]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, without added start or end tokens."""
        out: list[bytes] = [b""] * len(texts)
        plain: list[int] = []
        lowered: list[str] = []
        for i, text in enumerate(texts):
            if (low := self._settled(text) if text else "") is None or len(low) > LONGEST - BLOCK_CHARS:
                out[i] = self._encode_alone(text)
            elif low:
                plain.append(i)
                lowered.append(low)
        sizes = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1
        block = np.cumsum(sizes) // ENCODED_CHARS
        for some in np.split(np.arange(len(plain)), np.flatnonzero(np.diff(block)) + 1) if plain else ():
            encoded = self._encode_block("\n".join(lowered[some[0] : some[-1] + 1]), sizes[some])
            for i, ids in zip(some.tolist(), encoded):
                out[plain[i]] = ids
        return out

    def _encode_block(self, text: str, sizes: np.ndarray) -> list[bytes]:
        """Ids of settled texts joined by line ends; ``sizes`` counts each with its line end."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kind = KINDS[codes]
        begins = (kind != SPACE) & np.append(True, (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER))
        # 's 't 'm 'd 're 've 'll are words of their own where the apostrophe starts a run.
        quotes = np.flatnonzero(begins & (codes == ord("'")))
        if len(quotes):
            one, two = (codes[np.minimum(quotes + k, len(codes) - 1)] for k in (1, 2))
            long = np.isin(one * 256 + two, [ord(x) * 256 + ord(y) for x, y in ("re", "ve", "ll")]) & (two < 256) & (quotes + 2 < len(codes))
            short = np.isin(one, [*map(ord, "stmd")]) & (quotes + 1 < len(codes))
            begins[quotes[short | long] + 1] = False
            rest = np.append(quotes[short] + 2, quotes[long] + 3)
            rest = rest[rest < len(codes)]
            begins[rest[kind[rest] != SPACE]] = True
        starts = np.flatnonzero(begins)
        stops = np.flatnonzero(np.append((kind[1:] == SPACE) & (kind[:-1] != SPACE), kind[-1] != SPACE)) + 1
        ends = np.append(starts[1:], len(codes))
        if len(stops):
            ends = np.minimum(ends, stops[np.minimum(np.searchsorted(stops, starts, side="right"), len(stops) - 1)])
        words = self._word_numbers(text, codes, starts, ends)
        counts = self.counts[words]
        totals = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(self.offsets[words] - totals[:-1], counts) + np.arange(totals[-1])].tobytes()
        edges = (4 * totals[np.searchsorted(starts, np.append(0, np.cumsum(sizes)))]).tolist()
        self._forget()
        return [ids[i:j] for i, j in zip(edges, edges[1:])]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, special ones included, joined by spaces: the vocabulary names no other decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def codec(vocabulary_json: str) -> WordBpe:
    """The worker's encoder; it outlives the task, with the words it remembers."""
    return WordBpe(vocabulary_json)


def text_blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with the texts of each (null: empty), about BLOCK_CHARS characters at a time."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // BLOCK_CHARS
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows] if batch.num_rows else [0]
    for start, stop in zip(edges, edges[1:]):
        part = batch.slice(start, stop - start)
        yield part, [t or "" for t in part.column(column).to_pylist()]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(df: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the token ids of every whole text, packed as little-endian unsigned 32-bit integers.

    A column already named ``ids`` is replaced.  The vocabulary file (a few MB)
    is read once and sent to the executors.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kept = [c for c in df.columns if c != ids]
    schema = T.StructType([*df.select(*map(_quoted, kept)).schema, T.StructField(ids, T.BinaryType())])

    def run(batches):
        bpe = codec(vocabulary.value)
        for batch in batches:
            for part, texts in text_blocks(batch, text):
                encoded = pa.array(bpe.encode(texts), pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), encoded], [*kept, ids])

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, vocabulary_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the text that the ids in column ``ids`` stand for, special tokens included (null: empty)."""
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("string")
    def run(column):
        return column.map(lambda x: codec(vocabulary.value).decode(x or b""))

    return df.withColumn(decoded, run(F.col(_quoted(ids))))


def check_round_trip(df: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row ``n_tokens`` and the SHA-256 digests of its packed ids and of the text that they decode to.

    Texts are encoded and decoded in one pass, so a task holds one vocabulary and only the block at hand.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    source = df.select(df[key].alias("key"), df[text].alias("text"))

    def run(batches):
        bpe = codec(vocabulary.value)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for part, texts in text_blocks(batch, "text"):
                ids = bpe.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(digest, ids), pa.string()),
                     pa.array((digest(bpe.decode(x).encode()) for x in ids), pa.string())], ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("key", key)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
