"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and reduced to letters and word boundaries; runs of two
and three characters are hashed into a fixed number of buckets.  Training
counts them per language over about ``sample_per_language`` different labelled texts at
most (chosen by their hash, so the same texts give the same model, however many copies there are), with one
aggregation whose result is bounded by languages times buckets.  The matrix of log probabilities
is broadcast, and whole texts are scored in batches by summing its rows.

A text that is null or holds no letter is ``und`` with score 0.  Rows without a
label are not learnt from.  Without any labelled text, every text is ``und``.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm.bpe import text_blocks
from pricebook.llm.memory import gives_back

UNKNOWN = "und"
BUCKET_BITS = 16
GRAM_SIZES = (2, 3)
#: Added to every count, so that unseen n-grams keep a probability.
SMOOTHING = 0.5
#: Different labelled texts per language that a model is fitted on, about.
SAMPLE_PER_LANGUAGE = 4000
# Characters handled at once, so that a long text needs no more memory than a short one.
SPAN = 1 << 19
MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is none."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def grams(texts: list[str]):
    """Buckets of the texts' n-grams and the number of the text each stands in, a bounded span at a time.

    An n-gram lies within a word and the boundaries beside it.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    codes = _letters()[np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "replace"), "<u4")]
    owner = np.append(0, np.repeat(np.arange(len(texts)), sizes))
    kept = np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))
    codes, owner = codes[kept], owner[kept]
    longest = max(GRAM_SIZES)
    for start in range(0, len(codes), SPAN):
        # Spans overlap, so that each n-gram is whole in the span where it starts.
        span, own = codes[start : start + SPAN + longest - 1], owner[start : start + SPAN + longest - 1]
        for size in GRAM_SIZES:
            n = min(SPAN, len(span) - size + 1)
            if n <= 0:
                continue
            hashed = np.full(n, size, np.uint32)
            for k in range(size):
                hashed = (hashed ^ span[k : k + n]) * MULTIPLIERS[k]
                hashed ^= hashed >> np.uint32(15)
            inside = np.logical_and.reduce([span[k : k + n] > 0 for k in range(1, size - 1)]) if size > 2 else slice(None)
            yield (hashed >> np.uint32(32 - BUCKET_BITS))[inside], own[size - 1 : size - 1 + n][inside]


class Model:
    """Languages in ascending order and the log probability of each bucket in each."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + SMOOTHING
        self.log_probability = np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and posterior probability (equal priors) of each text; ties go to the first language."""
        sums = np.zeros((len(self.languages), len(texts)))
        for buckets, owner in grams(texts):
            for total, weights in zip(sums, self.log_probability):
                total += np.bincount(owner, weights[buckets], len(texts))
        spoken = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = sums.argmax(0)
        score = 1 / np.exp(sums - sums.max(0)).sum(0)
        return [self.languages[k] if s else UNKNOWN for k, s in zip(best.tolist(), spoken.tolist())], np.where(spoken, score, 0.0)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Count n-grams per language over about ``sample_per_language`` different texts of each.

    Languages that have no more labelled texts than that are learnt from all of them.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[lang].alias("lang")).filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((0, 1 << BUCKET_BITS)))
    number = {name: k for k, name in enumerate(languages)}
    limits = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1 << 30, (sample_per_language << 30) // n))])
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < limits[F.col("lang")]).distinct()

    @gives_back
    def count(batches):
        counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for part, texts in text_blocks(batch, "text"):
                own = np.array([number[x] for x in part.column("lang").to_pylist()])
                for buckets, owner in grams(texts):
                    counts += np.bincount((own[owner] << BUCKET_BITS) | buckets, minlength=counts.size).reshape(counts.shape)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], ["at", "n"])

    found = chosen.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(languages) << BUCKET_BITS)
    counts[found["at"]] = found["n"]
    return Model(languages, counts.reshape(len(languages), -1))


def identify(df: DataFrame, model: Model, text: str = "text", predicted: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of every whole text and its probability; columns of those names are replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in df.columns if c not in (predicted, score)]
    fields = [f for f in df.schema if f.name in kept]
    schema = T.StructType([*fields, T.StructField(predicted, T.StringType()), T.StructField(score, T.DoubleType())])

    @gives_back
    def run(batches):
        for batch in batches:
            for part, texts in text_blocks(batch, text):
                names, scores = shared.value.predict(texts)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores)], [*kept, predicted, score])

    return df.mapInArrow(run, schema)


def with_letters(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text holds a letter, whatever its language."""
    @gives_back
    def run(batches):
        for batch in batches:
            for part, texts in text_blocks(batch, text):
                yield part.filter(pa.array([any(map(str.isalpha, t)) for t in texts], pa.bool_()))

    return df.mapInArrow(run, df.schema)
