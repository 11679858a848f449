import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from comparo.llm.packing import pack, pack_histogram
from comparo.llm.queries import tokenizer_file
from comparo.llm.text import Encoder
from tests.llm.helpers import documents, prose, with_clashing_columns


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_are_those_of_the_tokenizer(tokenizer):
    encoder = Encoder(tokenizer_file().decode())
    texts = ["", " ", "Don't  stop!!! it's 3.14 …", "Été à l'œuvre, naïve.", "á ét", "ΟΔΟΣ ΣΑΣ", "日本語 text　wide", "x_y <|endoftext|> z", "tab\there\r\nline ª º ß İ", "word... (word). ½ ²", "THE!! a&&&"]
    r = random.Random(2)
    texts += ["".join(r.choice("aZé. ,'sß1́\n\t-_Σ中") for _ in range(40)) for _ in range(300)]
    for text in texts:
        assert encoder.ids(text.encode()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("histogram", [{}, {1: 5}, {100: 1}, {100: 7, 60: 3, 1: 90}, {51: 4, 50: 4, 49: 4}, {33: 10_000}])
def test_every_piece_gets_a_place_of_its_own(histogram):
    filled, seen = defaultdict(list), Counter()
    for length, first_rank, n, each, first_sequence, offset in pack_histogram(histogram, 100):
        assert first_rank == seen[length]
        seen[length] += n
        for i in range(n):
            filled[first_sequence + i // each].append((offset + i % each * length, length))
    assert seen == Counter(histogram)
    for places in filled.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 100
    assert sorted(filled) == list(range(len(filled)))
    if histogram == {33: 10_000}:
        assert len(filled) == 3334


def test_pieces_hold_all_ids_once(spark, tokenizer):
    texts = [None, "", "short", "short", prose(1, 900), *(prose(i, i * 7) for i in range(2, 40))]
    found = pack(with_clashing_columns(documents(spark, texts).repartition(5), "length", "rank"), tokenizer_file().decode(), 2, 256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length]))
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert pack(documents(spark, []), tokenizer_file().decode(), 2).count() == 0


def test_rows_without_or_with_the_same_id(spark):
    found = pack(documents(spark, [(None, "a"), (None, "a"), (3, "b"), (3, "b")]), tokenizer_file().decode(), 2).collect()
    assert len({(r.sequence_id, r.offset) for r in found}) == 4
