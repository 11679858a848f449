"""Words that differ by one character, and the form that a rare one stands for.

Two words differ by a replaced character if both are the same before and after
it, and by an inserted one if skipping it in the longer word gives the shorter.
"The same before" is a node of the trie of all words, "the same after" a node of
the trie of the reversed words. With the nodes numbered, both cases are equal
pairs of integers: no text is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comparo.functions.ranks import with_rank
from comparo.functions.staging import stage
from comparo.llm.text import arrow_rows

LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``(word, n)``: how often each run of letters occurs, with A-Z in lower
    case. Null texts have none."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_column, F.lit(LETTERS), F.lit(0))).alias("run")).groupBy("run").count()
    return runs.groupBy(F.translate("run", _UPPER, _UPPER.lower()).alias("word")).agg(F.sum("count").alias("n"))


class _Path:
    """Numbers of the trie nodes from the root to each of a series of sorted
    words. New nodes are numbered from ``first``."""

    def __init__(self, first: int, word: str = "", nodes: list[int] | None = None):
        self.next, self.word, self.nodes = first, word, nodes or [0]

    def to(self, word: str) -> list[int]:
        same = len(commonprefix((self.word, word)))
        new = self.next + len(word) - same
        self.nodes = self.nodes[: same + 1] + list(range(self.next, new))
        self.word, self.next = word, new
        return self.nodes


def trie_nodes(words: DataFrame, word: Column, name: str) -> DataFrame:
    """``(place, <name>)`` per row of ``words``: the numbers of the nodes from the
    root to ``word``, in one trie of all rows.

    Each task numbers a range of the sorted words. Only the nodes on the way to
    a range's first word can belong to other ranges too, so these are numbered
    beforehand: one word per task."""
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = words.select("place", word.alias("word")).repartitionByRange(tasks, "word")
    ranged = stage(ranged.withColumn("part", F.spark_partition_id()), "word-ranges")
    starts = sorted(map(tuple, ranged.groupBy("part").agg(F.min("word")).collect()))
    shared = _Path(1)
    ways = [(first, shared.to(first)) for _, first in starts]
    order = {part: i for i, (part, _) in enumerate(starts)}
    schema = pa.schema([("place", pa.int64()), (name, pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path, following = None, _Path(0), ("", [0])
        for b in batches:
            found = []
            for at, text in zip(b.column("part").to_pylist(), b.column("word").to_pylist()):
                if at != part:
                    part, i = at, order[at]
                    path = _Path((i + 1) << 40, *ways[i])
                    following = ways[i + 1] if i + 1 < len(ways) else ("", [0])
                path.to(text)
                same = len(commonprefix((text, following[0]))) + 1
                path.nodes[:same] = following[1][:same]
                found.append(path.nodes.copy())
            yield arrow_rows(schema, [b.column("place"), found])

    # Sorting by range first keeps each range together in its task.
    return ranged.repartitionByRange(tasks, "part").sortWithinPartitions("part", "word").mapInArrow(run, f"place long, {name} array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """``(place, n_near, nearest)`` for the ``(place, word)`` rows that have near
    words: how many differ from it by exactly one character inserted, deleted or
    replaced, and the lowest ``place`` among them.

    A pair of nodes has at most one word without a skipped character, and one
    per letter of the alphabet with one. These are counted, not paired."""
    nodes = words.join(trie_nodes(words, F.col("word"), "before"), "place").join(trie_nodes(words, F.reverse("word"), "after"), "place")
    letters = F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0))
    size = F.size("before") - 1
    # Of equal neighbouring letters, skipping any gives the same word: the first one counts.
    first = F.transform(letters, lambda c, i: (i == 0) | (c != F.coalesce(F.get(letters, i - 1), F.lit(""))))
    skipped = F.arrays_zip(F.slice("before", 1, size).alias("before"), F.reverse(F.slice("after", 1, size)).alias("after"), first.alias("first"))
    whole = F.arrays_zip(F.col("before"), F.reverse("after").alias("after"))
    keys = nodes.select("place", F.explode(skipped).alias("k")).select("place", "k.before", "k.after", "k.first", F.lit(True).alias("skips")).unionByName(
        nodes.select("place", F.explode(whole).alias("k")).select("place", "k.before", "k.after", F.lit(False).alias("first"), F.lit(False).alias("skips"))
    )
    same = Window.partitionBy("before", "after").orderBy(F.desc("skips"), "place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = keys.select(
        "place",
        "first",
        "skips",
        F.count_if("skips").over(same).alias("replaced"),
        F.count_if("first").over(same).alias("longer"),
        F.max(F.when(~F.col("skips"), F.col("place"))).over(same).alias("shorter"),
        F.min(F.when(F.col("skips"), F.col("place"))).over(same).alias("lowest"),
        F.nth_value("place", 2).over(same).alias("second"),
    )
    by_skip = F.col("replaced") - 1 + F.when(F.col("first") & F.col("shorter").isNotNull(), 1).otherwise(0)
    other = F.when(F.col("lowest") != F.col("place"), F.col("lowest")).when(F.col("replaced") > 1, F.col("second"))
    found = met.select(
        "place",
        F.when(F.col("skips"), by_skip).otherwise(F.col("longer")).alias("near"),
        F.when(F.col("skips"), F.least(other, "shorter")).otherwise(F.col("lowest")).alias("nearest"),
    )
    return found.where("nearest IS NOT NULL").groupBy("place").agg(F.sum("near").alias("n_near"), F.min("nearest").alias("nearest"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(place, root)`` from ``(place, form)``: where following the forms ends.
    Each step doubles how far every word looks ahead."""
    ahead = stage(forms.withColumnRenamed("form", "root"), "forms")
    while True:
        further = ahead.select(F.col("place").alias("root"), F.col("root").alias("further"))
        joined = ahead.join(further, "root", "left")
        ahead = stage(joined.select("place", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        if ahead.where("moved").isEmpty():
            return ahead.select("place", "root")
        ahead = ahead.drop("moved")


def spelling_variants(counts: DataFrame, least_length: int = 5, least_count: int = 3, times: float = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per word of the ``(word, n)``
    rows that has ``least_length`` characters and occurs ``least_count`` times.

    A word's ``form`` is the most frequent word that differs from it by one
    character, the first in character order among equals, if it occurs at least
    ``times`` as often; else null. ``root`` is where following the forms ends,
    the word itself if it has none; ``n_near`` counts the words that differ by
    one character. Each word must be in one row; null words are left out."""
    words = counts.where((F.length("word") >= least_length) & (F.col("n") >= least_count)).select("word", "n")
    # Places follow frequency, so the best of several words is the one with the lowest.
    words = stage(with_rank(words, [], [F.col("n").desc(), F.col("word").asc()], "place"), "words")
    near = stage(near_words(words.select("place", "word")), "near-words")
    best = words.select(F.col("place").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = words.join(near, "place", "left").join(best, "nearest", "left")
    is_form = F.col("form_n") >= times * F.col("n")
    found = stage(found.select("place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(is_form, F.col(c)).alias(c) for c in ("nearest", "form", "form_n"))), "variants")
    last = _last_forms(found.where("form IS NOT NULL").select("place", F.col("nearest").alias("form")))
    last = last.join(words.select(F.col("place").alias("root"), F.col("word").alias("last")), "root").select("place", "last")
    return found.join(last, "place", "left").select("word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", "form_n")
