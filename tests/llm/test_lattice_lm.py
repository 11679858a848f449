import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparo.llm import lattice_lm
from comparo.llm.lattice_lm import expected_pieces, lattice, marginal, score_texts, with_unknown, word_lattices, word_scores
from comparo.llm.queries import tokenizer_file
from tests.llm.helpers import documents, prose, with_clashing_columns

PIECES = {"▁": 0.1, "a": 0.2, "b": 0.1, "ab": 0.15, "▁a": 0.05, "ba": 0.1, "▁ab": 0.1, **{f"<0x{i:02X}>": 0.2 / 256 for i in range(256)}}


def segmentations(text):
    if not text:
        yield []
    for i in range(1, len(text) + 1):
        if text[:i] in PIECES:
            yield from ([text[:i], *rest] for rest in segmentations(text[i:]))


NUMBERS = {p: i for i, p in enumerate(PIECES)}
WEIGHTS = np.log(list(PIECES.values()))


def test_adds_up_all_segmentations():
    words = ["a", "ab", "abba", "babab"]
    found = lattice(["▁" + w for w in words], NUMBERS)
    total, _ = found.forward(WEIGHTS)
    for i, word in enumerate(words):
        ways = list(segmentations("▁" + word))
        weights = [math.prod(PIECES[p] for p in way) for way in ways]
        assert total[found.ends[i]] == pytest.approx(math.log(sum(weights)))
        assert marginal("▁" + word, NUMBERS, WEIGHTS) == pytest.approx(math.log(sum(weights)))
        seen = found.expected(WEIGHTS, np.eye(len(words))[i])
        expected = Counter()
        for way, w in zip(ways, weights):
            for p in way:
                expected[p] += w / sum(weights)
        assert {p: seen[k] for p, k in NUMBERS.items() if seen[k]} == pytest.approx(dict(expected))
    spelled = math.log(0.1) + 2 * math.log(0.2 / 256)
    assert marginal("▁é", NUMBERS, WEIGHTS) == pytest.approx(spelled)
    accented = lattice(["▁é"], NUMBERS)
    assert accented.forward(with_unknown(WEIGHTS, NUMBERS, accented.unknown))[0][-1] == pytest.approx(spelled)


def test_long_words_count_all_segmentations_and_teach_their_pieces(spark, monkeypatch):
    monkeypatch.setattr(lattice_lm, "BLOCK_CHARACTERS", 1_000)
    long = "ab" * 600
    words = spark.createDataFrame([(w.encode(), n) for w, n in [("a", 2), ("abba", 1), ("ba", 0), (long, 1), ("b" * 1500, 0)]], "word binary, n long")
    lattices = word_lattices(words, NUMBERS)
    scores = {bytes(r.word).decode(): r.score for r in word_scores(lattices, NUMBERS, WEIGHTS, 0.5, 1.0, 1e9).collect()}
    assert len(scores) == 5
    assert scores["b" * 1500] == pytest.approx(marginal("▁" + "b" * 1500, NUMBERS, WEIGHTS) - math.log(1e9))
    stretches = ["▁" + long[:999], long[999:], "▁a", "▁abba"]
    assert expected_pieces(lattices, NUMBERS, WEIGHTS) == pytest.approx(lattice(stretches, NUMBERS).expected(WEIGHTS, np.ones(4)))


@pytest.mark.parametrize("held", [200_000, 20])
def test_base_score_counts_every_word(spark, monkeypatch, held):
    monkeypatch.setattr(lattice_lm, "HELD_WORDS", held)
    texts = [None, "", "New words ONLY here", "é " * 5, "w" * 500, *(prose(i, 40, 90) for i in range(60))]
    docs = with_clashing_columns(documents(spark, texts).repartition(4), "word", "score", "row")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 7 != 2, tokenizer_file("piece_bpe_32k.model")).collect()}
    split = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, words in enumerate(split) if i % 7 != 2 for w in words)
    n, v = counts.total(), len(counts)
    assert len(found) == len(texts)
    for i, words in enumerate(split):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r.score < 0 and math.isfinite(r.score)


def test_every_word_learned_has_its_own_share_whatever_tasks_hold(spark, monkeypatch):
    often = " ".join(f"w{i}" for i in range(30))
    docs = documents(spark, [*[often] * 9, "qzxv qzxv qzxv", "once", "qzxv", "qzxw", "x" * 90, "x" * 90])
    scores = []
    for held in (200_000, 20, 0):
        monkeypatch.setattr(lattice_lm, "HELD_WORDS", held)
        found = score_texts(docs, F.col("doc_id") < 12, tokenizer_file("piece_bpe_32k.model")).collect()
        scores.append([r.score for r in sorted(found, key=lambda r: r.doc_id)])
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])
    # 270 + 3 + 1 + 1 words and 12 ends are learned; 1 word was seen once, none twice.
    end, whole = math.log10(13 / 289), math.log10((4 - 1 / 3) / 289)
    assert scores[0][11] == pytest.approx(end + whole, abs=1e-3)
    assert scores[0][12] < scores[0][11] - 2


def test_nothing_to_learn_from_and_odd_ids(spark):
    docs = documents(spark, [(None, "a b"), (1, "a b"), (1, "a b")])
    found = score_texts(docs, F.lit(None).cast("boolean"), tokenizer_file("piece_bpe_32k.model")).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == [(3, 0, 0)] * 3
    assert score_texts(docs.limit(0), F.lit(True), tokenizer_file("piece_bpe_32k.model")).count() == 0
