"""Document quality by logistic regression over hashed word n-grams.

Features are the hashed words and word pairs of a text and the n-grams of its
word shapes (upper or lower case, digits, punctuation, a repeated word), so
that junk is recognised by unseen words as well. The weights are fitted by
follow-the-regularised-leader updates (McMahan et al., 2013), which leave most
of them at zero; a score is one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comparo.functions.staging import stage
from comparo.llm.text import BoundedCache, arrow_rows, parts, utf8

BUCKETS = 1 << 18
#: Labelled documents to learn from; with more, those with the lowest hashes.
TRAINING_ROWS = 12_000

_KINDS = bytes(97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))
_RUNS = re.compile(rb"(.)\1+", re.DOTALL)


class _Codes(BoundedCache):
    """Hash of a word in lower case, and that of its shape. The worker process
    keeps one, whatever its tasks."""

    limit = 50_000

    def compute(self, word: bytes) -> int:
        shape = _RUNS.sub(rb"\1", word.translate(_KINDS))[:8]
        return crc32(word.lower()) << 32 | crc32(shape)


_codes = _Codes()


def _grams(codes: np.ndarray, n: int, seed: int) -> np.ndarray:
    out = np.full(max(0, len(codes) - n + 1), seed, np.uint64)
    for i in range(n):
        out = (out ^ codes[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out % np.uint64(BUCKETS)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted bucket numbers of a text, and their values, of unit length."""
    words = text.split()
    both = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    shape[1:][word[1:] == word[:-1]] = 1  # a repeated word is a shape of its own
    grams = [_grams(word, 1, 1), _grams(word, 2, 2), *(_grams(shape, n, 2 + n) for n in (1, 2, 3))]
    buckets, counts = np.unique(np.concatenate(grams), return_counts=True)
    values = 1 + np.log(counts)
    return buckets.astype(np.int32), (values / max(1.0, np.sqrt(values @ values))).astype(np.float32)


class FtrlRegression:
    """Logistic regression with per-coordinate FTRL-proximal updates; the last
    coordinate is the intercept."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        at, x = np.append(buckets, BUCKETS), np.append(values, 1)
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g * g


def fit(
    docs: DataFrame, labels: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", rows: int = TRAINING_ROWS, epochs: int = 3
) -> np.ndarray:
    """Weights learned from at most ``rows`` labelled documents, those whose
    ``learn`` (a condition on the labels' rows) holds. Labels other than 0 and
    1 are ignored; without any label every weight is zero."""
    known = labels.where(learn & F.col(label_column).isin(0, 1)).select(F.col(id_column).cast("long").alias("_id"), F.col(label_column).cast("int").alias("_label"))
    chosen = stage(known.orderBy(F.xxhash64("_id"), "_label").limit(rows), "training-rows")
    # `rows` bounds the chosen ids, so every task can hold them.
    texts = docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "_id")

    found = pa.schema([("order", pa.int64()), ("label", pa.int64()), ("buckets", pa.binary()), ("values", pa.binary())])

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for whole in batches for part in parts(whole)):
            pairs = [features(t) for t in utf8(b.column("text"))]
            yield arrow_rows(found, [b.column("_id"), b.column("_label").cast(pa.int64()), [p[0].tobytes() for p in pairs], [p[1].tobytes() for p in pairs]])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The arrays lie in the batches themselves, which are not copied.
        examples = [
            (np.frombuffer(i.as_buffer(), np.int32), np.frombuffer(v.as_buffer(), np.float32), y.as_py())
            for b in batches
            for i, v, y in zip(*(b.column(c) for c in ("buckets", "values", "label")))
        ]
        model = FtrlRegression()
        for _ in range(epochs):
            for example in examples:
                model.update(*example)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype(np.float32).tobytes()])], ["weights"])

    featured = texts.mapInArrow(featurise, "order long, label long, buckets binary, values binary")
    # The updates follow one another, so the bounded sample goes to one task.
    fitted = featured.repartition(1).sortWithinPartitions(F.xxhash64("order", F.lit(1)), "label").mapInArrow(train, "weights binary").first()
    return np.frombuffer(fitted[0], np.float32) if fitted else np.zeros(BUCKETS + 1, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is good, from 0 to 1; null counts as empty, and
    an empty text gets the score of the intercept alone."""

    def score(texts: pa.Array) -> pa.Array:
        out = []
        for t in (t for part in parts(texts) for t in utf8(part)):
            buckets, values = features(t)
            out.append(1 / (1 + np.exp(-float(weights[buckets] @ values + weights[-1]))))
        return pa.array(out, pa.float64())

    return F.arrow_udf(score, "double")(text)
