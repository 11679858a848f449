"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked. Two such
fingerprints agree on at least one of ``max_bits + 1`` bands of bits, which
deals out the search without losing a pair. Within a band the fingerprints'
distances to fixed reference fingerprints discard most pairs: by the triangle
inequality no distance can differ by more than ``max_bits`` between two linked
fingerprints. The rest is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comparo.functions.staging import stage
from comparo.llm.components import components
from comparo.llm.text import arrow_rows, spaced_words, utf8

SEED = 42
#: Reference fingerprints: hashes of the numbers from 0.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(24)], np.uint64)
#: A band value with more fingerprints than this is compared in several tasks.
BUCKET_ROWS = 20_000


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is 1 if more than half of the word shingles' hashes have it. A
    text shorter than a shingle is one shingle; without words it gives 0."""
    words = spaced_words(text)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """``(doc_id, fp)`` for every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("fp", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t, shingle) for t in utf8(b.column("text"))], np.uint64)
            yield arrow_rows(schema, [b.column("doc_id"), prints.view(np.int64)])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _bands(fp: Column, count: int) -> Column:
    """The fingerprint's bits in ``count`` bands, each with its number."""
    edges = [64 * i // count for i in range(count + 1)]
    values = [F.shiftrightunsigned(F.shiftleft(fp, 64 - hi), 64 - (hi - lo)) for lo, hi in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), v) for i, v in enumerate(values)])


def _linked(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For the fingerprints of one task, a smaller set of links with the same
    components as all links within ``groups``."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], groups))
    groups, prints, table = groups[order], prints[order], np.ascontiguousarray(table[order].T)
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    # Rows are compared with the one `step` places on. Once the group or the
    # first distance is too far off, it is so for every later row as well.
    left, step = np.arange(len(prints)), 0
    while True:
        step += 1
        left = left[left + step < len(prints)]
        left = left[(groups[left] == groups[left + step]) & (table[0, left + step] - table[0, left] <= max_bits)]
        if not left.size:
            break
        a = left[root[left] != root[left + step]]
        for distances in table[1:]:
            a = a[np.abs(distances[a] - distances[a + step]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        for i in a.tolist():
            x, y = find(i), find(i + step)
            root[max(x, y)] = min(x, y)
        while a.size and (root != root[root]).any():
            root = root[root]
    far = np.flatnonzero(root != np.arange(len(prints)))
    return prints[far], prints[root[far]]


def links(prints: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp`` that have the same
    components as all pairs within ``max_bits`` bits."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    banded = prints.select("fp", F.explode(_bands(F.col("fp"), max_bits + 1)).alias("band"))
    # A crowded band value is cut into parts, and every two parts meet in one task.
    crowded = banded.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / bucket_rows).alias("parts")).where("parts > 1")
    cut = banded.join(stage(crowded, "crowded"), "band", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    dealt = cut.withColumn("own", own).select(
        "fp", "band", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    )
    dealt = dealt.select("fp", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [(b.column("bucket").to_numpy(), b.column("fp").to_numpy().view(np.uint64)) for b in batches]
        if read:
            a, b = _linked(*(np.concatenate(c) for c in zip(*read)), max_bits)
            yield arrow_rows(schema, [a.view(np.int64), b.view(np.int64)])

    return dealt.repartition("bucket").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest document id that can be reached over
    links of at most ``max_bits`` differing bits. Null and empty texts have
    fingerprint zero and are linked like any other. A row without an id gets
    its component like the others; the component has no id if no row has one.
    """
    prints = stage(with_fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    firsts = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "firsts")
    roots = components(links(firsts.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = firsts.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
