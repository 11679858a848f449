"""Token ids as wavelet matrices, one compressed file per shard.

A wavelet matrix keeps one bit-plane per bit of the ids, highest first; after
each plane the ids are parted stably into those with a 0 and those with a 1.
Ranks on the planes then give any token by position, the number of times a
token occurs in a range, and its places, without decoding the shard.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comparo.functions.staging import spread, stage
from comparo.llm.bpe import codec, grouped
from comparo.llm.storage import open_file, write_file
from comparo.llm.text import arrow_rows

MAGIC = b"WAVELET1"
#: Tokens after which a task closes a shard and starts the next.
SHARD_TOKENS = 4 << 20
#: Characters of texts encoded together: more of them share their words.
GROUP_CHARACTERS = 4 << 20


class BitPlane:
    """Bits with rank and select."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed, self.size = packed, size

    @cached_property
    def words(self) -> np.ndarray:
        padded = np.zeros(-(-self.size // 64) * 8 + 8, np.uint8)
        padded[: len(self.packed)] = self.packed
        return padded.view("<u8")

    @cached_property
    def before(self) -> np.ndarray:
        """Ones before each 64-bit word."""
        return np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size, bitorder="little").view(bool)

    def rank(self, bit: int, at: int) -> int:
        """How often ``bit`` occurs before position ``at``."""
        word, rest = divmod(at, 64)
        ones = int(self.before[word]) + (int(self.words[word]) & ((1 << rest) - 1)).bit_count()
        return ones if bit else at - ones

    def select(self, bit: int, nth: np.ndarray) -> np.ndarray:
        """Positions of the occurrences of ``bit`` numbered ``nth`` from 0."""
        starts = np.arange(len(self.before)) * 64
        before = self.before if bit else starts - self.before
        word = np.searchsorted(before, nth, side="right") - 1
        inside = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        wanted = (nth - before[word] + 1)[:, None]
        return word * 64 + (np.cumsum(inside, axis=1) >= wanted).argmax(axis=1)


class WaveletMatrix:
    def __init__(self, planes: list[BitPlane], zeros: list[int], size: int):
        self.planes, self.zeros, self.size = planes, zeros, size

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes, zeros = [], []
        for shift in reversed(range(width)):
            on = (ids & ids.dtype.type(1 << shift)).astype(bool)
            planes.append(BitPlane(np.packbits(on, bitorder="little"), len(ids)))
            off = ids[~on]
            zeros.append(len(off))
            ids = np.concatenate((off, ids[on]))
        return cls(planes, zeros, len(ids))

    def decode(self) -> np.ndarray:
        """All ids, rebuilt from the lowest plane up."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            on, above = plane.bits(), np.empty_like(ids)
            above[~on] = ids[:zeros]
            above[on] = ids[zeros:] | ids.dtype.type(1 << shift)
            ids = above
        return ids

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.size:
            raise IndexError(at)
        token = 0
        for plane, zeros in zip(self.planes, self.zeros):
            bit = int(plane.packed[at >> 3]) >> (at & 7) & 1
            token = token << 1 | bit
            at = plane.rank(bit, at) + zeros * bit
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences in a range lie after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for shift, plane, zeros in zip(reversed(range(len(self.planes))), self.planes, self.zeros):
            bit = token >> shift & 1
            start, end = (plane.rank(bit, x) + zeros * bit for x in (start, end))
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` to before ``end``."""
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def positions(self, token: int) -> np.ndarray:
        """All places of ``token``, in ascending order."""
        at = np.arange(*self._range(token, 0, self.size))
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bit = token >> shift & 1
            at = plane.select(bit, at - zeros * bit)
        return at


def dump_shard(ids: np.ndarray, doc_ids: list[int | None], lengths: list[int]) -> bytes:
    """A shard's file: a JSON header, then the compressed parts it locates."""
    matrix = WaveletMatrix.build(ids)
    known = np.array([d is not None for d in doc_ids], np.uint8)
    parts = [np.array([d or 0 for d in doc_ids], "<i8"), known, np.array(lengths, "<i8"), *(p.packed for p in matrix.planes)]
    packed = [pa.compress(p.tobytes(), codec="zstd", asbytes=True) for p in parts]
    header = {"tokens": matrix.size, "zeros": matrix.zeros, "parts": [[p.nbytes, len(c)] for p, c in zip(parts, packed)]}
    head = json.dumps(header).encode()
    return MAGIC + len(head).to_bytes(8, "little") + head + b"".join(packed)


class Shard:
    """A shard read from its file: its documents and their token ids."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token shard")
        at = 16 + int.from_bytes(content[8:16], "little")
        header, parts = json.loads(content[16:at]), []
        for size, packed in header["parts"]:
            parts.append(pa.decompress(content[at : at + packed], decompressed_size=size, codec="zstd", asbytes=True) if size else b"")
            at += packed
        known = np.frombuffer(parts[1], np.uint8)
        self.doc_ids = [d if k else None for d, k in zip(np.frombuffer(parts[0], "<i8").tolist(), known)]
        self.lengths = np.frombuffer(parts[2], "<i8")
        planes = [BitPlane(np.frombuffer(p, np.uint8), header["tokens"]) for p in parts[3:]]
        self.ids = WaveletMatrix(planes, header["zeros"], header["tokens"])


def write_shards(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Write all documents' ids to ``folder`` in ascending id order, each
    followed by ``end_id``, and return the shards ``(path, start, tokens)``.

    A null text counts as empty. Documents without an id come first; rows that
    share an id follow each other. An empty table writes no shard.
    """
    schema = pa.schema([("task", pa.int64()), ("part", pa.int64()), ("path", pa.string()), ("tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, task = codec(tokenizer_json).encode, np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        doc_ids, arrays, tokens, part = [], [], 0, 0

        def close() -> pa.RecordBatch:
            content = dump_shard(np.concatenate(arrays), doc_ids, [len(a) for a in arrays])
            return arrow_rows(schema, [[task], [part], [write_file(folder, f"{task:06d}-{part:04d}.wavelet", content)], [tokens]])

        for b in batches:
            encoded = (ids for texts in grouped(b.column("text"), GROUP_CHARACTERS) for ids in encode(texts))
            for doc_id, content in zip(b.column("doc_id").to_pylist(), encoded):
                ids = np.frombuffer(content + end, "<u4")
                doc_ids.append(doc_id)
                arrays.append(ids)
                tokens += len(ids)
                if tokens >= shard_tokens:
                    yield close()
                    doc_ids, arrays, tokens, part = [], [], 0, part + 1
        if doc_ids:
            yield close()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = stage(ordered.mapInArrow(run, "task long, part long, path string, tokens long"), "shards")
    # One row per task, then the shards of each task.
    tasks = shards.groupBy("task").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("task").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    return shards.join(tasks, "task").select("path", start.alias("start"), "tokens")


def read_shards(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the
    shards ``(path, start)``, from the ids that their files hold."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, start in zip(b.column("path").to_pylist(), b.column("start").to_pylist()):
                with open_file(path) as f:
                    shard = Shard(f.read())
                ids, ends = shard.ids.decode().astype("<u4"), np.cumsum(shard.lengths)
                starts = ends - shard.lengths
                sums = [zlib.crc32(ids[a:z]) for a, z in zip(starts.tolist(), ends.tolist())]
                yield arrow_rows(schema, [shard.doc_ids, starts + start, shard.lengths, sums])

    return spread(shards.select("path", "start")).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")

