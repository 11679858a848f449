"""Benchmark items inside training documents.

An item is found in a document when at least ``containment`` of its distinct
word shingles are there. Items are short and documents long, so a sketch of a
document would miss most items. Only the items are sketched: if a share t of n
shingles must be present, at most n - ceil(t n) can be missing, and one of any
n - ceil(t n) + 1 shingles must be found. Each item is therefore filed under
that many of its lowest-hashing shingles, a number set by the size class it
falls in, and every document shingle is looked up. No item can be missed.
Candidates are then confirmed by counting shingles exactly.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comparo.llm.text import arrow_rows, plain_words, utf8

#: Punctuation outside ASCII, in UTF-8: of Latin-1, general, CJK and full width.
_MARKS = re.compile(rb"\xc2[\x80-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\xbf]|\xef\xbc[\x81-\x8f\x9a-\xa0]")
#: Characters of scripts without spaces between words: Thai, kana and ideographs.
_UNSPACED = re.compile(rb"\xe0[\xb8\xb9][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2}")

SHINGLE = 5
#: One or two words can't be told from everyday phrases.
LEAST_WORDS = 3
CONTAINMENT = 0.8
#: UTF-8 bytes of benchmark text that a task searches for at once. A larger
#: benchmark is searched in several passes over the documents.
BLOCK_BYTES = 16 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes) -> list[bytes]:
    """Words in lower case, without punctuation. In scripts that don't put
    spaces between words, each character is a word."""
    if not text.isascii():
        text = text.decode("utf-8", "replace").lower().encode()
        text = _UNSPACED.sub(rb" \g<0> ", _MARKS.sub(b" ", text))
    return plain_words(text)


def _shingles(own: list[bytes], size: int) -> Iterable[tuple[bytes, ...]]:
    return zip(*(own[i:] for i in range(size)))


class ItemIndex:
    """Benchmark items filed under their MinHash sketches. An item that is
    shorter than a shingle is one shingle of its own length."""

    def __init__(self, items: Iterable[tuple[int | None, bytes]], shingle: int = SHINGLE, containment: float = CONTAINMENT):
        self.shingle, self.containment = shingle, containment
        self.items: list[tuple[int | None, frozenset[tuple[bytes, ...]]]] = []
        self.codes: dict[bytes, int] = {}
        filed: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            own = words(text)
            if len(own) < LEAST_WORDS:
                continue
            size = min(shingle, len(own))
            shingles = frozenset(_shingles(own, size))
            self.codes.update((w, xxhash.xxh64_intdigest(w)) for w in own)
            hashes = np.unique(self._hashes(own, size))
            largest = 1 << len(shingles).bit_length()  # of the item's size class
            for h in hashes[: largest - math.ceil(containment * largest - 1e-9) + 1].tolist():
                filed[size][h].append(len(self.items))
            self.items.append((item_id, shingles))
        # By shingle length: the sorted hashes, and the items filed under each.
        self.filed = {size: (np.array(sorted(of), np.uint64), [of[k] for k in sorted(of)]) for size, of in filed.items()}

    def _hashes(self, own: list[bytes], size: int) -> np.ndarray:
        """A hash per shingle, in order; only shingles of known words count."""
        codes = np.fromiter((self.codes.get(w, 0) for w in own), np.uint64, len(own))
        n = max(0, len(own) - size + 1)
        out, known = np.zeros(n, np.uint64), np.ones(n, bool)
        for i in range(size):
            part = codes[i : i + n]
            out = (out ^ part) * _MIX
            out ^= out >> np.uint64(29)
            known &= part != 0
        return out[known]

    def search(self, text: bytes) -> list[tuple[int | None, int, int]]:
        """``(item_id, shingles found, shingles of the item)`` of every item in the text."""
        own = words(text)
        counts = []
        for size, (keys, filed) in self.filed.items():
            hashes = self._hashes(own, size)
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            candidates = {i for k in set(at[keys[at] == hashes].tolist()) for i in filed[k]}
            if candidates:
                present = set(_shingles(own, size))
                counts += [(self.items[i][0], len(self.items[i][1] & present), len(self.items[i][1])) for i in sorted(candidates)]
        return [c for c in counts if c[1] >= self.containment * c[2] - 1e-9]


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, block_bytes: int) -> Iterator[list[tuple]]:
    items = benchmark.select(F.col(id_column).cast("long").alias("item_id"), F.col(text_column).cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = math.ceil(size / block_bytes)
    for i in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == i).collect()]


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    containment: float = CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``(doc_id, item_id, shared, shingles, containment)`` for every item that
    a document contains. Items of three or four words are found where all
    their words follow one another; shorter ones and null texts match nothing.
    Equal items are all reported, and so are all rows that repeat a
    document.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("shared", pa.int64()), ("shingles", pa.int64())])
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def search(block: list[tuple]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(((i, bytes(t)) for i, t in block), containment=containment)
            for b in batches:
                hits = [(d, *h) for d, t in zip(b.column("doc_id").to_pylist(), utf8(b.column("text"))) for h in index.search(t)]
                yield arrow_rows(schema, zip(*hits) if hits else [[]] * 4)

        return rows.mapInArrow(run, "doc_id long, item_id long, shared long, shingles long")

    found = [search(block) for block in _blocks(benchmark, item_column, item_text_column, block_bytes)]
    if not found:
        found = [rows.limit(0).selectExpr("doc_id", "doc_id item_id", "doc_id shared", "doc_id shingles")]
    return reduce(DataFrame.unionByName, found).withColumn("containment", F.col("shared") / F.col("shingles"))
