"""Training sequences of a fixed length, packed from whole documents.

Documents longer than a sequence are cut; the pieces are packed by
shortest-pack-first over the histogram of their lengths (Krell et al.,
"Efficient Sequence Packing without Cross-contamination", 2021). The packing
itself sees only how many pieces have each length, so its size is bounded by
the sequence length. Pieces then find their place by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comparo.functions.staging import stage
from comparo.llm.text import arrow_rows, encoder, parts, utf8

SEQUENCE_TOKENS = 4096


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots ``(length, first_rank, n, each, first_sequence, offset)``.

    The ``n`` pieces of ``length`` ranked from ``first_rank`` on fill the
    sequences from ``first_sequence`` on, ``each`` in a row from ``offset``.
    Lengths are placed longest first, always into the shortest packs that
    exist, and into new ones where none has room.
    """
    # By free room: how many packs there are, and their (length, number) runs.
    packs: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = defaultdict(list)
    rooms: list[int] = []  # heap of the rooms in use, largest first

    def put(free: int, count: int, runs: tuple[tuple[int, int], ...]) -> None:
        if free not in packs:
            heapq.heappush(rooms, -free)
        packs[free].append((count, runs))

    def take() -> tuple[int, int, tuple[tuple[int, int], ...]]:
        free = -rooms[0]
        count, runs = packs[free].pop()
        if not packs[free]:
            del packs[free]
            heapq.heappop(rooms)
        return free, count, runs

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if rooms and -rooms[0] >= length:
                free, count, runs = take()
                # More than one piece at once, as long as the pack stays the shortest.
                each = max(1, (free + (rooms[0] if rooms else 0)) // length)
            else:
                free, count, runs, each = capacity, left, (), capacity // length
            each = min(each, left)
            used = min(count, left // each)
            if runs and count > used:
                put(free, count - used, runs)
            if runs and runs[-1][0] == length:
                runs, each_before = runs[:-1], runs[-1][1]
            else:
                each_before = 0
            put(free - length * each, used, (*runs, (length, each_before + each)))
            left -= used * each

    slots, ranks, sequence = [], defaultdict(int), 0
    for free in sorted(packs):
        for count, runs in packs[free]:
            offset = 0
            for length, each in runs:
                slots.append((length, ranks[length], count * each, each, sequence, offset))
                ranks[length] += count * each
                offset += length * each
            sequence += count
    return slots


def pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, id_column: str, text_column: str) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens, task, rank)``: the token
    ids of each document with ``end_id``, cut at multiples of ``capacity``;
    ``rank`` numbers a task's pieces of equal length."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("task", pa.int64()), ("rank", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, task = encoder(tokenizer_json).ids, np.array([end_id], "<u4"), TaskContext.get().partitionId()
        ranks: dict[int, int] = defaultdict(int)
        for b in (part for whole in batches for part in parts(whole)):
            rows = []
            for doc_id, text in zip(b.column("doc_id").to_pylist(), utf8(b.column("text"))):
                ids = np.concatenate((encode(text), end))
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), task, ranks[len(piece)]))
                    ranks[len(piece)] += 1
            yield arrow_rows(schema, zip(*rows) if rows else [[]] * 7)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, rank long")


def pack(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = SEQUENCE_TOKENS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)``
    for every piece. A null or empty text is the end token alone. Rows with
    equal or null ids are packed one by one like any others; an empty table
    gives no sequence.
    """
    cut = stage(pieces(docs, tokenizer_json, end_id, capacity, id_column, text_column), "pieces")
    per_task = cut.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = stage(per_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "lengths")
    # At most `capacity` rows, whatever the number of documents.
    histogram = {r[0]: r[1] for r in per_task.groupBy("length").agg(F.sum("n")).collect()}
    schema = "length long, first_rank long, n long, each long, first_sequence long, offset long"
    slots = cut.sparkSession.createDataFrame(pack_histogram(histogram, capacity), schema)
    ranked = cut.join(per_task.drop("n"), ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    # The histogram bounds the number of slots, so they fit in every task.
    nth = ranked["rank"] - slots["first_rank"]
    placed = ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & (nth >= 0) & (nth < slots["n"]))
    return placed.select(
        "doc_id", "start", ranked["length"], "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("offset") + nth % F.col("each") * ranked["length"]).alias("offset"),
    )
