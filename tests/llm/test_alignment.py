import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from comparo.llm.alignment import align_texts, walk, with_pair_counts
from comparo.llm.queries import aligned_tokens, tokenizer_file
from tests.llm.helpers import documents, prose, rows, with_clashing_columns

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain_alignment(texts):
    """``(n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` per text,
    by comparing every token's bytes with those of the other tokenizer."""
    a = Tokenizer.from_str(tokenizer_file(A).decode())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=tokenizer_file(B))
    found = []
    for text in texts:
        whole, groups, links = b" " + (text or "").encode(), [], []
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        # A writes every byte as one character: most stand for themselves, the others come from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(i): i for i in shown} | {chr(256 + n): i for n, i in enumerate(i for i in range(256) if i not in shown)}
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_ids = b.encode(text) if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b.id_to_piece(i)]]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(([], [], [], []))
            continue
        a_ends, b_ends = np.cumsum([len(t) for t in a_bytes]).tolist(), np.cumsum([len(t) for t in b_bytes]).tolist()
        for i, x in enumerate(a_ids):
            for j, y in enumerate(b_ids):
                if max(a_ends[i] - len(a_bytes[i]), b_ends[j] - len(b_bytes[j])) < min(a_ends[i], b_ends[j]):
                    links.append((x, y))
        start = 0
        for end in sorted({*a_ends} & {*b_ends}):
            sides = [",".join(str(x) for x, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))]
            groups.append("|".join(sides))
            start = end
        found.append((a_ids, b_ids, groups, links))
    counts = Counter(link for *_, links in found for link in links)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    return [(len(x), len(y), len(g), len(k), sum(counts[p] == best[p[1]] for p in k), sum(counts[p] for p in k), ";".join(g)) for x, y, g, k in found]


def odd_texts():
    """Texts made up for the test."""
    r = random.Random(4)
    texts = [None, "", " ", "hello world", "hello world", "  two  spaces ", "Été à l'œuvre 日本語", "<s> <|endoftext|> </s>", "tab\tand\r\nlines\n\n", "½ ﬁ ① é", "▁ mark", "a\u0000b", "é" * 40]
    return texts + ["".join(r.choice("etaoin shrdlu.,'é中\n") for _ in range(r.randrange(90))) for _ in range(40)] + [prose(5, 400)]


@pytest.mark.parametrize("stretch", [1, 2, 7, 1000])
def test_walk_links_what_overlaps(stretch):
    r = random.Random(stretch)
    for _ in range(50):
        size = r.randrange(1, 60)
        a, b = ([*sorted(r.sample(range(1, size), r.randrange(size))), size] for _ in range(2))
        a_at, b_at, a_cut, b_cut = walk(np.array(a), np.array(b), stretch)
        expected = [(i, j) for i in range(len(a)) for j in range(len(b)) if max([0, *a][i], [0, *b][j]) < min(a[i], b[j])]
        assert sorted(zip(a_at.tolist(), b_at.tolist())) == expected
        assert [a[i] for i in a_cut] == [b[j] for j in b_cut] == sorted({*a} & {*b})


@pytest.mark.parametrize("held", [0, 40, 1 << 20])
def test_agrees_with_comparing_all_tokens(spark, held):
    texts = odd_texts()
    docs = with_clashing_columns(documents(spark, texts).repartition(3), "links", "place", "a")
    aligned = align_texts(docs, tokenizer_file(A).decode(), tokenizer_file(B))
    found = rows(with_pair_counts(aligned, held), "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert found == [(i, *e) for i, e in enumerate(plain_alignment(texts))]


def test_rows_without_or_with_the_same_id(spark):
    docs = documents(spark, [(None, "a b"), (3, "a b"), (3, "a b")])
    found = rows(with_pair_counts(align_texts(docs, tokenizer_file(A).decode(), tokenizer_file(B))), "doc_id", "n_links", "count_sum")
    assert found == [(None, 2, 6), (3, 2, 6), (3, 2, 6)]
    assert with_pair_counts(align_texts(documents(spark, []), tokenizer_file(A).decode(), tokenizer_file(B))).count() == 0


def test_query_gives_the_digest_of_the_groups(spark, scratch):
    texts = [None, "some words"]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    expected = [(*e[:6], sha256(e[6].encode()).hexdigest() if e[0] else "") for e in plain_alignment(texts)]
    assert [r[1:] for r in rows(aligned_tokens(spark, scratch))] == expected
