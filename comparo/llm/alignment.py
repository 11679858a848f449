"""How the tokens of two tokenizers lie over the same text.

Two pointers walk over a text's tokens, one per tokenizer. Each step links the
two tokens they are at, which overlap, and moves on the one that ends first;
where both end at one byte, the text is cut. One NumPy vector holds the pointers
of all texts of a batch, and finished texts leave it. A long text walks in
several places at once, each with a stretch of its tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comparo.functions.staging import stage
from comparo.llm.bpe import codec, decoder, grouped
from comparo.llm.text import arrow_rows

#: Tokens that one place of the pointer vector walks over.
STRETCH = 256
#: Pairs of ids whose counts every task may hold. Those of all other pairs, the
#: rarest, are joined; the result is the same.
HELD_PAIRS = 1 << 20

_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])
_LINKS = "array<struct<a:int,b:int,n:int>>"


def walk(a_ends: np.ndarray, b_ends: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of two ways to cut the same bytes into tokens, given by
    the tokens' ends: the places of linked tokens, in no special order, and
    those of the last tokens before each cut."""
    a = np.arange(0, len(a_ends), stretch)
    stop = np.minimum(a + stretch, len(a_ends))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), "right")
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        cuts.append((a[both], b[both]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        if not (walking := a < stop).all():
            a, b, stop = a[walking], b[walking], stop[walking]
    if not links:
        return (np.zeros(0, np.int64),) * 4
    return *(np.concatenate(p) for p in zip(*links)), *(np.sort(np.concatenate(p)) for p in zip(*cuts))


class _Side:
    """One tokenizer's tokens: their bytes, and their ids in digits with what
    follows them inside a group and at its end."""

    def __init__(self, tokens: list[bytes], end: bytes):
        self.tokens, self.sizes = tokens, np.array([len(t) for t in tokens])
        self.inside = np.array([b"%d," % i for i in range(len(tokens))], object)
        self.ending = np.array([b"%d%s" % (i, end) for i in range(len(tokens))], object)

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join([self.tokens[i] for i in ids.tolist()]) == text

    def digits(self, ids: np.ndarray, ends_at: np.ndarray) -> np.ndarray:
        out = self.inside[ids]
        out[ends_at] = self.ending[ids[ends_at]]
        return out


class Aligner:
    """Aligns a byte-level BPE (A) with a SentencePiece model (B). Each text is
    read with a space before it, which B adds by itself."""

    def __init__(self, a_json: str, b_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = codec(a_json, True), SentencePieceProcessor(model_proto=b_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_side = _Side(decoder(a_json).tokens, b"|")
        self.b_side = _Side([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], b";")

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, bytes, pa.StructArray]]:
        """``(n_a, n_b, n_groups, groups, links)`` per text."""
        a_ids = [np.frombuffer(i, "<u4").astype(np.int64) for i in self.a.encode([" " + t for t in texts])]
        b_ids = [np.array(i, np.int64) for i in self.b.encode(texts, num_threads=1)]
        none = np.zeros(0, np.int64)
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not (text and self.a_side.spells(a_ids[i], whole) and self.b_side.spells(b_ids[i], whole)):
                a_ids[i] = b_ids[i] = none
        # The texts follow one another, so a text's end is a cut as well.
        a_to, b_to = (np.cumsum([len(i) for i in ids]) for ids in (a_ids, b_ids))
        a_all, b_all = np.concatenate(a_ids), np.concatenate(b_ids)
        a, b, a_cut, b_cut = walk(np.cumsum(self.a_side.sizes[a_all]), np.cumsum(self.b_side.sizes[b_all]))

        # A group is written as its A tokens, then its B tokens.
        digits = np.empty(len(a_all) + len(b_all), object)
        a_place, b_place = np.arange(len(a_all)), np.arange(len(b_all))
        b_before = np.append(0, b_cut + 1)
        digits[a_place + b_before[np.searchsorted(a_cut, a_place)]] = self.a_side.digits(a_all, a_cut)
        digits[b_place + (a_cut + 1)[np.searchsorted(b_cut, b_place)]] = self.b_side.digits(b_all, b_cut)

        # Equal links of a text are one entry with their number.
        text_of = np.searchsorted(a_to, a, "right")
        codes = (text_of * len(self.a_side.sizes) + a_all[a]) * len(self.b_side.sizes) + b_all[b]
        codes, times = np.unique(codes, return_counts=True)
        codes, b_linked = np.divmod(codes, len(self.b_side.sizes))
        text_of, a_linked = np.divmod(codes, len(self.a_side.sizes))
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (a_linked, b_linked, times)], fields=list(_LINK))
        to = np.searchsorted(text_of, np.arange(len(texts)), "right").tolist()
        groups_to = np.searchsorted(a_cut, a_to)  # cuts before each text's end
        groups = np.diff(np.append(0, groups_to)).tolist()
        at = digits_at = 0
        for i in range(len(texts)):
            end = int(a_to[i] + b_to[i])
            yield len(a_ids[i]), len(b_ids[i]), groups[i], b"".join(digits[digits_at:end].tolist())[:-1], links[at : to[i]]
            at, digits_at = to[i], end


@lru_cache(maxsize=1)
def _aligner(a_json: str, b_model: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(a_json, b_model)


def align_texts(docs: DataFrame, a_json: str, b_model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, groups, links)`` for every row.

    ``groups`` lists the token ids between cuts, as ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds each pair of ids that overlap, and how often they do. A
    text that is null or empty, or that a tokenizer changes, has no tokens:
    zeros, an empty string and no links.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()), ("links", pa.list_(_LINK))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_json, b_model)
        for b in batches:
            at = 0
            for texts in grouped(b.column("text")):
                *counts, groups, links = zip(*aligner.align(texts))
                offsets = np.cumsum([0, *map(len, links)]).astype(np.int32)
                yield arrow_rows(schema, [b.column("doc_id").slice(at, len(texts)), *counts, pa.array(groups, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(offsets, pa.concat_arrays(links)).cast(pa.list_(_LINK))])
                at += len(texts)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, n_a long, n_b long, n_groups long, groups string, links {_LINKS}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, count, best)``: how many links of all texts hold each pair of
    ids, and whether no other A id is linked with the B id more often. Each B
    id's pairs are at most as many as A has ids."""
    counted = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.sum("l.n").alias("count"))
    return counted.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def _held_pairs(pairs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted codes of the most frequent pairs, with their counts and marks: as
    many powers of two as fit the limit."""
    sizes = pairs.groupBy(F.floor(F.log2("count")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, held = None, 0
    for power, n in sizes:
        held += n
        if held > most:
            break
        least = 2**power
    code = F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")
    table = pairs.where(F.lit(False) if least is None else F.col("count") >= least).select(code.alias("code"), "count", "best").toArrow()
    columns = [table.column(c).to_numpy() for c in ("code", "count", "best")]
    order = np.argsort(columns[0])
    return tuple(c[order] for c in columns)


def with_pair_counts(aligned: DataFrame, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """``aligned`` with, in place of ``links``, how many links a text has
    (``n_links``), how many of them are with their B id's most frequent partner
    in all texts, ties included (``n_best``), and the sum over the links of how
    often their pair is linked in all texts (``count_sum``)."""
    aligned = stage(aligned, "aligned")
    pairs = stage(pair_counts(aligned), "pair-counts")
    held = aligned.sparkSession.sparkContext.broadcast(_held_pairs(pairs, held_pairs))
    schema = pa.schema([("place", pa.int64()), ("n_links", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64()), ("others", pa.list_(_LINK))])
    kept = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, best = held.value
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            links = batch.column("links")
            entries = links.flatten()
            a, b, n = (entries.field(i).to_numpy().astype(np.int64) for i in range(3))
            text = np.repeat(np.arange(len(links)), np.diff(links.offsets.to_numpy()))
            at = np.minimum(np.searchsorted(codes, a << 32 | b), max(len(codes) - 1, 0))
            known = codes[at] == a << 32 | b if len(codes) else np.zeros(len(a), bool)
            sums = np.zeros((3, len(links)), np.int64)
            np.add.at(sums[0], text, n)
            np.add.at(sums[1], text[known], (n * best[at])[known] if len(codes) else 0)
            np.add.at(sums[2], text[known], (n * counts[at])[known] if len(codes) else 0)
            offsets = np.append(0, np.cumsum(np.bincount(text[~known], minlength=len(links)))).astype(np.int32)
            others = pa.ListArray.from_arrays(offsets, entries.filter(pa.array(~known))).cast(pa.list_(_LINK))
            own = arrow_rows(schema, [np.arange(place, place + len(links)), *sums, others])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *own.columns], names=[*kept, *schema.names])
            place += len(links)

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    first = stage(aligned.mapInArrow(run, f"{types}, place long, n_links long, n_best long, count_sum long, others {_LINKS}"), "held-pairs")
    rare = first.select("place", F.explode("others").alias("l")).select("place", "l.*").join(pairs, ["a", "b"])
    rare = rare.groupBy("place").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("count")).alias("more_sum"))

    def whole(held_part: str, more: str) -> Column:
        return (F.col(held_part) + F.coalesce(more, F.lit(0))).alias(held_part)

    return first.join(rare, "place", "left").select(*kept, "n_links", whole("n_best", "more_best"), whole("count_sum", "more_sum"))
