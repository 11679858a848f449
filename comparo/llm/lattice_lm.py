"""Text probability under a unigram model of subword pieces.

A word can be split into pieces of an existing vocabulary in many ways. The
forward recursion adds up the probabilities of all of them in log space, which
gives the marginal probability of the word; a text is its words and an end. The
pieces' probabilities start from the vocabulary's own scores and are fitted to
the words of the documents learned from. Each word of these documents is also a
piece of its own, with the share of the text that it makes up less a discount;
the vocabulary's pieces share what the discounts leave.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comparo.functions.staging import stage
from comparo.llm.text import arrow_rows, spaced_words, utf8

#: Words with the highest counts that every task may hold, and their length.
#: The scores of all other words are joined; the result is the same.
HELD_WORDS = 200_000
HELD_BYTES = 64
#: Weight of the vocabulary's scores, as a number of pieces seen.
PRIOR_PIECES = 1_000.0
#: Fitting steps, each over all words learned from.
FITTING_STEPS = 4
#: Characters of the words whose lattice is stored and worked on together.
BLOCK_CHARACTERS = 100_000
#: Pieces are fitted to longer words in stretches of this many characters. Their
#: own probability still counts all segmentations.
LONG_WORD = 1_000
_FLUSH_WORDS = 400_000
_START = "▁"  # marks the start of a word in the vocabulary


class Lattice(NamedTuple):
    """All ways to split some texts into pieces. Texts share the nodes of their
    common prefixes, so neighbours in sorted order cost little. Nodes are
    numbered by depth from the root, 0; the edges into a node lie together."""

    starts: np.ndarray  # node where an edge begins
    pieces: np.ndarray  # its piece; numbers beyond the vocabulary are for ``unknown``
    ways: np.ndarray  # edges into each node
    levels: np.ndarray  # nodes of each depth
    ends: np.ndarray  # last node of each text
    unknown: str  # characters outside the vocabulary, which are spelled in bytes

    def forward(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each node over all ways to it, and of each edge."""
        edge = weights[self.pieces]
        total, first = np.zeros(len(self.ways)), np.append(0, np.cumsum(self.ways))
        low = 1
        for size in self.levels[1:]:
            high = low + size
            part = slice(first[low], first[high])
            sums, groups = total[self.starts[part]] + edge[part], first[low:high] - first[low]
            top = np.maximum.reduceat(sums, groups)
            total[low:high] = top + np.log(np.add.reduceat(np.exp(sums - np.repeat(top, self.ways[low:high])), groups))
            low = high
        return total, edge

    def expected(self, weights: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the texts, each taken ``times``."""
        total, edge = self.forward(weights)
        share = np.bincount(self.ends, times, len(total))  # of the segmentations, by where a piece ends
        part = np.exp(total[self.starts] + edge - np.repeat(total, self.ways))
        first, high = np.append(0, np.cumsum(self.ways)), len(total)
        for size in self.levels[:0:-1]:
            low = high - size
            edges = slice(first[low], first[high])
            part[edges] *= np.repeat(share[low:high], self.ways[low:high])
            np.add.at(share, self.starts[edges], part[edges])
            high = low
        return np.bincount(self.pieces, part, len(weights))


def lattice(texts: Iterable[str], numbers: Mapping[str, int]) -> Lattice:
    """The lattice of ``texts`` over the pieces that ``numbers`` numbers."""
    longest = max(map(len, numbers), default=1)
    starts, pieces, ways, depth = array("i"), array("i"), array("i", [0]), array("i", [0])
    unknown: dict[str, int] = {}
    ends, path, last = [], [0], ""
    for text in texts:
        same = len(commonprefix((text, last)))
        del path[same + 1 :]
        for end in range(same + 1, len(text) + 1):
            before = len(pieces)
            for start in range(max(0, end - longest), end):
                piece = numbers.get(text[start:end])
                if piece is not None:
                    starts.append(path[start])
                    pieces.append(piece)
            if (character := text[end - 1]) not in numbers:
                starts.append(path[end - 1])
                pieces.append(unknown.setdefault(character, len(numbers) + len(unknown)))
            path.append(len(depth))
            depth.append(end)
            ways.append(len(pieces) - before)
        ends.append(path[-1])
        last = text
    levels = np.asarray(depth)
    order = np.argsort(levels, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    by_end = np.argsort(np.repeat(place, ways), kind="stable")
    return Lattice(
        place[np.asarray(starts, np.int32)][by_end], np.asarray(pieces, np.int32)[by_end], np.asarray(ways)[order],
        np.bincount(levels).astype(np.int32), place[np.asarray(ends, np.int32)], "".join(unknown),
    )


def with_unknown(weights: np.ndarray, numbers: Mapping[str, int], characters: str) -> np.ndarray:
    """``weights`` followed by those of characters that are spelled in bytes."""
    return np.append(weights, [sum(weights[numbers[f"<0x{b:02X}>"]] for b in c.encode()) for c in characters])


def marginal(text: str, numbers: Mapping[str, int], weights: np.ndarray) -> float:
    """Log probability of one text of any length over all its segmentations. Only
    as many sums are kept as a piece can reach back."""
    longest = max(map(len, numbers), default=1)
    total = deque([0.0], maxlen=longest)
    for end in range(1, len(text) + 1):
        reach = len(total)
        sums = [total[reach - n] + weights[numbers[p]] for n in range(1, reach + 1) if (p := text[end - n : end]) in numbers]
        if text[end - 1] not in numbers:
            sums.append(total[-1] + with_unknown(weights, numbers, text[end - 1])[-1])
        top = max(sums)
        total.append(top + math.log(sum(math.exp(x - top) for x in sums)))
    return float(total[-1])


def word_counts(docs: DataFrame, text_column: str, learn: Column) -> DataFrame:
    """``(word, n)`` for the words of all texts, with how often they are in
    those to ``learn`` from; each task adds up its own words first."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taught, others = Counter(), Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            words = [*taught, *(w for w in others if w not in taught)]
            for i in range(0, len(words), 50_000):
                part = words[i : i + 50_000]
                yield arrow_rows(schema, [part, [taught[w] for w in part]])

        for b in batches:
            for text, learned in zip(utf8(b.column("text")), b.column("learn").to_pylist()):
                (taught if learned else others).update(spaced_words(text))
                if len(taught) + len(others) > _FLUSH_WORDS:
                    yield from rows()
                    taught, others = Counter(), Counter()
        yield from rows()

    rows = docs.select(F.col(text_column).alias("text"), learn.alias("learn"))
    return rows.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def sorted_words(words: DataFrame) -> DataFrame:
    """Neighbouring words in one task, in order."""
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return words.repartitionByRange(tasks, "word").sortWithinPartitions("word")


def discount(counts: DataFrame) -> float:
    """What each word's count is lowered by in favour of words not seen, from
    how many words were seen once and twice. One more of the latter keeps it
    below 1, so every word seen has a share of its own."""
    once, twice = counts.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    return once / (once + 2 * (twice + 1))


def word_lattices(words: DataFrame, numbers: Mapping[str, int]) -> DataFrame:
    """Sorted words in blocks, each with its lattice as integer arrays.

    A word of over ``LONG_WORD`` characters has a row without a lattice; rows
    without words hold its stretches of that length, from which pieces are
    fitted. ``n`` goes with the words, or else with the stretches."""
    schema = pa.schema([("words", pa.list_(pa.binary())), ("n", pa.list_(pa.int64())), *[(f, pa.binary()) for f in Lattice._fields[:-1]], ("unknown", pa.string())])

    def row(words: list[bytes], n: list[int], texts: list[str]) -> pa.RecordBatch:
        *arrays, unknown = lattice(texts, numbers)
        return arrow_rows(schema, [[words], [n], *[[a.astype("<i4").tobytes()] for a in arrays], [unknown]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, times, texts, size = [], [], [], 0
        for b in batches:
            for word, n in zip(b.column("word").to_pylist(), b.column("n").to_pylist()):
                text = _START + word.decode("utf-8", "replace")
                if len(text) > LONG_WORD:
                    yield row([word], [n], [])
                    for i in range(0, len(text) if n else 0, BLOCK_CHARACTERS):
                        block = text[i : i + BLOCK_CHARACTERS]
                        stretches = [block[j : j + LONG_WORD] for j in range(0, len(block), LONG_WORD)]
                        yield row([], [n] * len(stretches), stretches)
                    continue
                words.append(word)
                times.append(n)
                texts.append(text)
                size += len(text)
                if size > BLOCK_CHARACTERS:
                    yield row(words, times, texts)
                    words, times, texts, size = [], [], [], 0
        if words:
            yield row(words, times, texts)

    arrays = ", ".join(f"{f} binary" for f in Lattice._fields[:-1])
    return sorted_words(words.select("word", "n")).mapInArrow(run, f"words array<binary>, n array<long>, {arrays}, unknown string")


def _stored_lattices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Lattice]]:
    for i in range(batch.num_rows):
        arrays = [np.frombuffer(batch.column(f)[i].as_py(), "<i4") for f in Lattice._fields[:-1]]
        yield i, np.array(batch.column("n")[i].as_py(), np.int64), Lattice(*arrays, batch.column("unknown")[i].as_py())


def word_scores(lattices: DataFrame, numbers: Mapping[str, int], weights: np.ndarray, less: float, rest: float, total: float) -> DataFrame:
    """``(word, n, score)``: the words with their natural log probability.

    A word seen ``n`` times has ``n - less`` parts of ``total`` as a whole;
    ``rest`` parts are for words made of pieces with these ``weights``."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64()), ("score", pa.float64())])
    spelled = math.log(rest / total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, n, ways in _stored_lattices(b):
                words = b.column("words")[i].as_py()
                if len(ways.ends):
                    scores = ways.forward(with_unknown(weights, numbers, ways.unknown))[0][ways.ends] + spelled
                else:
                    scores = np.array([marginal(_START + w.decode("utf-8", "replace"), numbers, weights) for w in words]) + spelled
                seen = n > 0
                scores[seen] = np.logaddexp(scores[seen], np.log((n[seen] - less) / total))
                yield arrow_rows(schema, [words, n, scores])

    return lattices.where(F.size("words") > 0).mapInArrow(run, "word binary, n long, score double")


def _vocabulary_prior(vocabulary: bytes) -> dict[str, float]:
    """Shares of a SentencePiece model's pieces, falling with the rank that
    their scores give them."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    prior = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or _START in piece[1:]):
            prior[piece] = 1e-4 if model.is_byte(i) else 1 / (10 - model.get_score(i))
    total = sum(prior.values())
    return {p: w / total for p, w in prior.items()}


def expected_pieces(lattices: DataFrame, numbers: Mapping[str, int], weights: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the distinct words learned from, over
    all their segmentations: one number per piece of the vocabulary."""
    schema = pa.schema([("piece", pa.int32()), ("n", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(numbers))
        for b in batches:
            for _, n, ways in _stored_lattices(b):
                if len(ways.ends):
                    seen += ways.expected(with_unknown(weights, numbers, ways.unknown), (n > 0).astype(float))[: len(seen)]
        found = np.flatnonzero(seen)
        yield arrow_rows(schema, [found.astype(np.int32), seen[found]])

    found = lattices.drop("words").mapInArrow(run, "piece int, n double").groupBy("piece").agg(F.sum("n")).collect()
    seen = np.zeros(len(numbers))
    for piece, n in found:
        seen[piece] = n
    return seen


def fit_pieces(lattices: DataFrame, prior: Mapping[str, float], numbers: Mapping[str, int]) -> np.ndarray:
    """Natural log probabilities of the vocabulary's pieces within a word.

    Expectation maximisation from the vocabulary's own scores. Each distinct
    word counts once, since the pieces are there for words that are rare or
    new."""
    start = np.array(list(prior.values()))
    weights = np.log(start)
    for _ in range(FITTING_STEPS):
        parts = expected_pieces(lattices, numbers, weights) + PRIOR_PIECES * start
        weights = np.log(parts / parts.sum())
    return weights


def _met_often(scored: DataFrame) -> DataFrame:
    """The most frequent words: as many powers of two as fit the limit."""
    short = scored.where("n > 0").where(F.octet_length("word") <= HELD_BYTES)
    sizes = short.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, held = None, 0
    for power, n in sizes:
        held += n
        if held > HELD_WORDS:
            break
        least = 2**power
    return short.where(F.lit(False) if least is None else F.col("n") >= least)


def score_texts(docs: DataFrame, learn: Column, vocabulary: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` per row.

    ``learn`` picks the rows to learn from; null counts as false. Tokens are
    the lower-case words and one end per text. ``base_score`` is the log10
    probability of the text under word counts with one added, ``score`` that of
    the subword model. A null or empty text is its end alone. With nothing to
    learn from, the vocabulary's own scores decide.
    """
    learn = F.coalesce(learn, F.lit(False))
    listed = stage(word_counts(docs, text_column, learn), "word-counts")
    counts, documents = listed.where("n > 0"), docs.where(learn).count()
    words, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, distinct = words + documents, kinds + (documents > 0)
    # One more of the end and of a new word, so that neither is impossible.
    less, parts = discount(counts), tokens + 2
    end = math.log((documents + 1) / parts)
    prior = _vocabulary_prior(vocabulary)
    numbers = {piece: i for i, piece in enumerate(prior)}
    lattices = stage(word_lattices(listed, numbers), "word-lattices")
    scored = stage(word_scores(lattices, numbers, fit_pieces(lattices, prior, numbers), less, less * kinds + 1, parts), "word-scores")

    # Words met often are added up where the text is read, the others are joined.
    near = {bytes(w): (math.log10(n + 1), s) for w, n, s in _met_often(scored).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(near)
    names = ["row", "doc_id", "n_tokens", "known", "gain", "score", "words", "times"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    schema = pa.schema(list(zip(names, types)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, row = shared.value, TaskContext.get().partitionId() << 40
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column("doc_id").to_pylist(), utf8(b.column("text"))):
                own = Counter(spaced_words(text))
                known, gain, score, others = int(documents > 0), math.log10(documents + 1), end, []
                for word, times in own.items():
                    if found := held.get(word):
                        known += times
                        gain += times * found[0]
                        score += times * found[1]
                    else:
                        others.append(word)
                rows.append((row, doc_id, own.total() + 1, known, gain, score, others, [own[w] for w in others]))
                row += 1
            yield arrow_rows(schema, zip(*rows) if rows else [[]] * len(names))

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    first = stage(rows.mapInArrow(run, "row long, doc_id long, n_tokens long, known long, gain double, score double, words array<binary>, times array<long>"), "held-words")
    others = first.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    joined = others.join(scored, "word").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_gain"),
        F.sum(F.col("times") * F.col("score")).alias("more_score"),
    )

    def whole(part: str) -> Column:
        return F.col(part) + F.coalesce(f"more_{part}", F.lit(0))

    return first.drop("words", "times").join(joined, "row", "left").select(
        "doc_id",
        "n_tokens",
        whole("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (whole("gain") - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
        (whole("score") / math.log(10)).alias("score"),
    )
