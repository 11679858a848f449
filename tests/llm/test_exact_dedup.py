import hashlib
import re

from pyspark.sql import functions as F

from comparo.llm.exact_dedup import exact_duplicates, merge_copies
from tests.llm.helpers import documents, rows, with_clashing_columns

TEXTS = ["a b", "a  b", "a\t\nb", "a b", "A b", None, "", " ", "\n", "x" * 5000, "x" * 5000, "a b ", "unique"]


def expected(texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), []).append(i)
    return [(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g]


def test_groups_equal_texts_over_many_partitions(spark):
    docs = with_clashing_columns(documents(spark, TEXTS * 5).repartition(7), "digest", "salt", "n")
    found = exact_duplicates(docs)
    assert rows(found, "doc_id", "keep_id", "group_size", "kept") == sorted(expected(TEXTS * 5))
    digests = dict(rows(found, "doc_id", "digest"))
    assert bytes(digests[2]) == hashlib.sha256(b"a b").digest()


def test_different_texts_with_one_digest_stay_apart(spark):
    found = exact_duplicates(documents(spark, TEXTS * 2), digest=lambda t: F.length(t).cast("string").cast("binary"))
    assert rows(found, "doc_id", "keep_id", "group_size", "kept") == sorted(expected(TEXTS * 2))


def test_chance_hits_of_the_bitmap_change_nothing(spark, monkeypatch):
    monkeypatch.setattr("comparo.llm.exact_dedup.BITMAP_BITS", 32768)
    texts = [f"text {i % 4000}" for i in range(6000)]
    found = exact_duplicates(documents(spark, texts))
    assert rows(found, "doc_id", "keep_id", "group_size", "kept") == sorted(expected(texts))


def test_salted_groups_are_merged_in_another_exchange(spark, capsys):
    candidates = spark.createDataFrame([(b"d", "t", s, s, 1) for s in range(9)], "digest binary, text string, salt int, first long, n long")
    merge_copies(candidates).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2 and "salt" in plan.split("Exchange hashpartitioning")[2].split("]")[0]
    assert rows(merge_copies(candidates), "keep_id", "group_size") == [(0, 9)]


def test_rows_without_an_id_and_repeated_rows(spark):
    found = exact_duplicates(documents(spark, [(None, "a"), (5, "a"), (5, "a"), (None, "b"), (None, "b")]))
    assert rows(found, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 2, True), (None, None, 2, True), (None, 5, 3, False), (5, 5, 3, True), (5, 5, 3, True),
    ]
    assert exact_duplicates(documents(spark, [])).count() == 0
