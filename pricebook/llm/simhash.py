"""Document fingerprints: SimHash over word triples, and the search for fingerprints that differ in few bits.

Every run of three words of a text (all of its words, if fewer) is a term, its
weight the number of times it occurs.  The 128 bits of a term's hash vote for or
against each bit of the fingerprint.  The votes of two bits are added in one
64-bit sum, so a text of up to 2**31 words needs 64 plain sums, which Spark adds
up before it shuffles anything.

Null and empty texts have one term, the empty word.  Equal texts have equal
fingerprints, whatever their key; repeated keys are summed together, so keys
must be unique.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_TERM = 3
PAIR = 0x1_0000_0001  # the lowest bit of either half of a 64-bit number
HALVES = ("high", "low")


def split_words(text: Column) -> Column:
    return F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"\s+")


def term_hashes(words: Column) -> Column:
    """Hash of each term of an array of words, which must be a plain column: each term reads it again."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS_PER_TERM, F.lit(0)))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS_PER_TERM)]))


def fingerprint(df: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per key with the two halves of its text's fingerprint, ``high`` and ``low``."""
    words = df.select(*keys, split_words(df[text]).alias("words"))
    terms = words.select(*keys, F.explode(term_hashes(F.col("words"))).alias("high")).withColumn("low", F.xxhash64("high", F.lit(1)))
    votes = {f"{half}_{k}": F.sum(F.shiftright(half, k).bitwiseAND(F.lit(PAIR))) for half in HALVES for k in range(32)}
    summed = terms.groupBy(*keys).agg(F.count("*").alias("terms"), *[v.alias(name) for name, v in votes.items()])

    def bits(half: str) -> Column:
        word = F.lit(0).cast("long")
        for k in range(32):
            vote = F.col(f"{half}_{k}")
            for count, place in ((vote.bitwiseAND(F.lit(0xFFFFFFFF)), k), (F.shiftrightunsigned(vote, 32), k + 32)):
                word = word.bitwiseOR(F.when(2 * count > F.col("terms"), F.lit(1 << place if place < 63 else -(1 << 63))).otherwise(F.lit(0).cast("long")))
        return word

    return summed.select(*keys, *[bits(half).alias(half) for half in HALVES])


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(x), 16, "0") for x in (high, low)]))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - distance(a, b) / F.lit(128.0)


def within_radius(fingerprints: DataFrame, radius: int, spare_blocks: int = 2) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``radius`` bits.

    The 128 bits are cut into ``radius + spare_blocks`` blocks.  Two fingerprints
    within the radius agree in ``spare_blocks`` blocks at least, so there is one
    table for each choice of so many blocks, keyed by their bits moved to the
    front; candidates meet in a table and are compared bit by bit.  Copies are
    one fingerprint here, so a group of copies adds no pairs.  Returns the
    fingerprints ``high``, ``low``, ``other_high``, ``other_low`` (the smaller
    one first) and ``bits``.
    """
    distinct = fingerprints.filter("high is not null and low is not null").select("high", "low").distinct()
    count = radius + spare_blocks
    edges = [128 * k // count for k in range(count + 1)]
    digits = F.concat(*[F.lpad(F.bin(x), 64, "0") for x in HALVES])
    blocks = [F.substring(digits, a + 1, b - a) for a, b in zip(edges, edges[1:])]
    tables = F.array(*[F.xxhash64(F.lit(n), *[blocks[k] for k in chosen]) for n, chosen in enumerate(combinations(range(count), spare_blocks))])
    keyed = distinct.select("high", "low", F.explode(tables).alias("table_key"))
    other = keyed.select(F.col("high").alias("other_high"), F.col("low").alias("other_low"), "table_key")
    bits = distance((F.col("high"), F.col("low")), (F.col("other_high"), F.col("other_low")))
    ordered = F.struct("high", "low") < F.struct(F.col("other_high").alias("high"), F.col("other_low").alias("low"))
    return keyed.join(other, "table_key").filter(ordered & (bits <= radius)).select("high", "low", "other_high", "other_low", bits.alias("bits")).distinct()
