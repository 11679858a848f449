"""Exact duplicates, found by digest and confirmed by full content.

Only texts whose digest occurs more than once are compared: a bitmap of these
digests stops the others before they leave their task. Equal texts are combined
within each input task first, then in salted groups of each digest, then over
the salts; every one of these steps groups by the text itself. A text that a
third of all rows repeat therefore reaches the last step as a few rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comparo.functions.staging import stage
from comparo.llm.text import arrow_rows

SALTS = 32
#: Characters of distinct texts that a task holds to combine its own copies.
HELD_CHARACTERS = 128 << 20
#: Bits of the bitmap of repeated digests, 16 MB at any size of the input. Texts
#: that share a bit by chance are compared as well, and found to be alone.
BITMAP_BITS = 1 << 27


def one_space(text: Column) -> Column:
    """Every run of ASCII white space as one space; null as the empty text."""
    return F.coalesce(F.regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " "), F.lit(""))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _bit(digest: str) -> Column:
    """The place of a digest in the bitmap, counted from 1."""
    return F.pmod(F.xxhash64(digest), F.lit(BITMAP_BITS)) + 1


def _repeated_digests(listed: DataFrame) -> np.ndarray:
    """The bytes of a bitmap of all digests that occur more than once."""
    bits = listed.groupBy("digest").count().where("count > 1").select(_bit("digest").alias("bit"))
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow()
    bitmap = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for part, content in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
        bitmap[part - 1] = np.frombuffer(content, np.uint8)
    return bitmap.ravel()


def _combine_locally(rows: DataFrame, repeated: np.ndarray) -> DataFrame:
    """One row per distinct text of an input task whose digest is in the bitmap:
    its smallest id and count."""
    shared = rows.sparkSession.sparkContext.broadcast(repeated)
    schema = pa.schema([("digest", pa.binary()), ("text", pa.string()), ("salt", pa.int32()), ("first", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() % SALTS
        groups: dict[tuple[bytes, str], list] = {}
        held = 0

        def combined() -> Iterator[pa.RecordBatch]:
            items = list(groups.items())
            for i in range(0, len(items), 2000):
                part = items[i : i + 2000]
                yield arrow_rows(schema, [[k[0] for k, _ in part], [k[1] for k, _ in part], [salt] * len(part), [v[0] for _, v in part], [v[1] for _, v in part]])

        for b in batches:
            bit = b.column("bit").to_numpy() - 1
            b = b.filter(pa.array((shared.value[bit >> 3] >> (bit & 7) & 1).astype(bool)))
            for doc, digest, text in zip(*(b.column(c).to_pylist() for c in ("doc_id", "digest", "text"))):
                group = groups.get((digest, text))
                if group is None:
                    groups[digest, text] = [doc, 1]
                    held += len(text)
                else:
                    group[0] = doc if group[0] is None else group[0] if doc is None else min(group[0], doc)
                    group[1] += 1
            if held > HELD_CHARACTERS:
                yield from combined()
                groups, held = {}, 0
        yield from combined()

    return rows.withColumn("bit", _bit("digest")).mapInArrow(run, "digest binary, text string, salt int, first long, n long")


def merge_copies(candidates: DataFrame) -> DataFrame:
    """``(digest, text, keep_id, group_size)`` from rows combined by task."""
    salted = candidates.groupBy("digest", "text", "salt").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    return salted.groupBy("digest", "text").agg(F.min("first").alias("keep_id"), F.sum("n").alias("group_size"))


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """``(doc_id, digest, keep_id, group_size, kept)`` for every row.

    Texts are equal when they are identical after ``one_space``; null counts
    as empty. Of equal texts the row with the smallest id stays. Rows without
    an id stay only if no equal text has one; rows that share an id stay or go
    together. Texts that differ are never merged, even if their digests agree.
    """
    text = one_space(F.col(text_column))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text")).withColumn("digest", digest(F.col("text")))
    # The digests alone tell which texts need comparing.
    listed = stage(rows.select("doc_id", "digest"), "digests")
    equal = stage(merge_copies(_combine_locally(rows, _repeated_digests(listed))), "equal-texts")

    clashing = stage(equal.groupBy("digest").count().where("count > 1").select("digest"), "clashes")
    one_text = equal.drop("text").join(clashing, "digest", "left_anti")
    found = listed.join(one_text, "digest", "left")
    if not clashing.isEmpty():  # different texts with one digest: only the text tells them apart
        apart = rows.join(clashing, "digest", "left_semi").join(equal, ["digest", "text"]).drop("text")
        found = found.join(clashing, "digest", "left_anti").unionByName(apart)
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        "digest",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
    )
