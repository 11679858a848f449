import random

import pytest
from pyspark.sql import functions as F

from comparo.llm.spelling import count_words, spelling_variants, trie_nodes
from tests.llm.helpers import documents, rows, with_clashing_columns

COLUMNS = "word", "form", "root", "n", "n_near", "form_n"


def plain_variants(counts, least_length=5, least_count=3):
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}

    def shorter(w):
        return {w[:i] + w[i + 1 :] for i in range(len(w))}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return abs(len(a) - len(b)) == 1 and min(a, b, key=len) in shorter(max(a, b, key=len))

    form, found = {}, []
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
        found.append((w, n, len(others)))

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, near_by, words[form[w]] if form[w] else None) for w, n, near_by in found)


@pytest.mark.parametrize("seed", range(3))
def test_agrees_with_comparing_all_words(spark, seed):
    r = random.Random(seed)
    # Made-up words of few letters, so that many are near each other.
    counts = {"".join(r.choice("abé") for _ in range(r.randrange(1, 9))): r.choice([1, 3, 4, 6, 8, 16, 40]) for _ in range(500)}
    counts |= {"aaaaaaaa": 5, "aaaaaaaaa": 11, "z" * 3000: 3, "z" * 3001: 6, "ÀÉÎÕÜ": 3, "ÀÉÎÕÜÿ": 9}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(7)
    found = sorted(rows(spelling_variants(table), *COLUMNS), key=lambda r: r[0])
    assert found == plain_variants(counts)


def test_each_node_of_the_trie_has_one_number(spark):
    r = random.Random(1)
    words = sorted({"".join(r.choice("ab") for _ in range(r.randrange(1, 9))) for _ in range(300)})
    table = spark.createDataFrame(list(enumerate(words)), "place long, word string").repartition(5)
    numbers = {}
    for place, nodes in rows(trie_nodes(table, F.col("word"), "nodes")):
        assert len(nodes) == len(words[place]) + 1
        for i, node in enumerate(nodes):
            assert numbers.setdefault(node, words[place][:i]) == words[place][:i]
    assert len(set(numbers.values())) == len(numbers)


def test_words_are_runs_of_letters(spark):
    texts = [None, "", "It's l'Été: ÉTÉ été-2x", "œuvre a_b", (None, "it x" * 2), "A" * 200_000]
    expected = {"it": 2, "s": 1, "l": 1, "Été": 1, "ÉtÉ": 1, "été": 1, "x": 2, "uvre": 1, "a": 1, "b": 1, "xit": 1, "a" * 200_000: 1}
    assert dict(rows(count_words(with_clashing_columns(documents(spark, texts), "run", "word", "n")))) == expected


def test_without_words(spark):
    assert spelling_variants(count_words(documents(spark, [None, "a b"]))).count() == 0
    assert spelling_variants(count_words(documents(spark, []))).count() == 0
