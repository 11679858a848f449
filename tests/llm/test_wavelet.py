import zlib

import numpy as np
import pytest

from comparo.functions.staging import new_path
from comparo.llm.queries import tokenizer_file
from comparo.llm.text import Encoder
from comparo.llm.wavelet import Shard, WaveletMatrix, dump_shard, read_shards, write_shards
from tests.llm.helpers import documents, prose, rows


@pytest.mark.parametrize("ids", [[], [0], [7], [5, 0, 5, 3, 70_000, 5], np.random.default_rng(1).integers(0, 300, 1000).tolist()])
def test_access_count_and_positions(ids):
    shard = Shard(dump_shard(np.array(ids, np.uint32), [4, None], [len(ids), 0]))
    assert (shard.doc_ids, shard.lengths.tolist()) == ([4, None], [len(ids), 0])
    matrix = shard.ids
    assert matrix.decode().tolist() == ids
    assert [matrix[i] for i in range(len(ids))] == ids
    for token in {*ids[:40], 1, 99_999}:
        assert matrix.positions(token).tolist() == [i for i, t in enumerate(ids) if t == token]
        for a, b in ((0, len(ids)), (len(ids) // 3, len(ids) // 2)):
            assert matrix.count(token, a, b) == ids[a:b].count(token)
    with pytest.raises(IndexError):
        matrix[len(ids)]


def test_planes_have_one_bit_per_token():
    matrix = WaveletMatrix.build(np.arange(800) % 256)
    assert [p.packed.nbytes for p in matrix.planes] == [100] * 8


def test_shards_give_back_all_documents_in_order(spark):
    texts = [None, "", *(prose(i, i * 9) for i in range(60)), "last"]
    docs = documents(spark, texts).repartition(6)
    shards = write_shards(docs, new_path(spark, "shards"), tokenizer_file().decode(), 2, shard_tokens=1500)
    assert shards.count() > 5
    encoder, start, expected = Encoder(tokenizer_file().decode()), 0, []
    for i, text in enumerate(texts):
        ids = np.append(encoder.ids((text or "").encode()), 2).astype("<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(read_shards(shards)) == expected


def test_odd_ids_and_an_empty_table(spark):
    folder = new_path(spark, "shards")
    found = rows(read_shards(write_shards(documents(spark, [(5, "a"), (None, "b"), (5, "a")]), folder, tokenizer_file().decode(), 2)))
    assert [r[:3] for r in found] == [(None, 0, 2), (5, 2, 2), (5, 4, 2)]
    assert read_shards(write_shards(documents(spark, []), folder, tokenizer_file().decode(), 2)).count() == 0
