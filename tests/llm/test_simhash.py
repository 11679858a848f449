import random

import numpy as np
import pytest
import xxhash

from comparo.llm.components import components
from comparo.llm.simhash import fingerprint, links, near_duplicates
from tests.llm.helpers import documents, prose, rows, with_clashing_columns


def plain_fingerprint(text, shingle=4):
    words = text.lower().split()
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprints_follow_their_definition():
    for text in ("", "one", "One two THREE", "a b c d", "a b c d e a b c d e", prose(1, 300)):
        assert fingerprint(text.encode(), 4) == plain_fingerprint(text)


@pytest.mark.parametrize("bucket_rows", [20_000, 7])
def test_links_have_the_components_of_all_close_pairs(spark, bucket_rows):
    r = random.Random(3)
    prints = {r.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:25]:  # chains of close fingerprints, and near misses
        for _ in range(8):
            for b in r.sample(range(64), r.choice([1, 3, 4, 5])):
                p ^= 1 << b
            prints.add(p)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    found = links(table, 4, bucket_rows)
    assert plain_components(signed, rows(found)) == plain_components(signed, close)
    expected = {n: c for n, c in plain_components(signed, close).items() if n != c}
    assert dict(rows(components(found))) == expected


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(100)] + [(200, 201), (5, 5), (None, 3)]
    found = dict(rows(components(spark.createDataFrame(chain, "a long, b long"))))
    assert found == {**{i: 0 for i in range(1, 101)}, 201: 200}


def test_copies_empties_and_odd_rows(spark):
    text = prose(5, 200)
    docs = documents(spark, [(7, text), (3, text.upper()), (9, text + " tail"), (4, prose(6, 200)), (20, None), (21, " \n"), (None, text), (4, prose(6, 200))])
    found = rows(near_duplicates(with_clashing_columns(docs, "fp", "component_id")), "doc_id", "component_id")
    assert found == [(None, 3), (3, 3), (4, 4), (4, 4), (7, 3), (9, 3), (20, 20), (21, 20)]
    assert near_duplicates(docs.limit(0)).count() == 0
