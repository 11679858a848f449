import gzip
import hashlib

import pytest

from comparo.functions.staging import new_path
from comparo.llm.storage import write_file
from comparo.llm.warc import list_archives, page_number, read_warc, record, write_warc
from tests.llm.helpers import prose, rows, with_clashing_columns

LONG = "<p>" + "é" * 60
PAGES = [
    (1, "http://a/", LONG), (2, None, None), (3, "http://a/ b\n", LONG), (4, "", "short"), (5, "u", "short"),
    (6, "u", ""), (0, "u", LONG), (None, "u", LONG), (9, "u", "<b>\x1f\x8b\x08" + "x" * 300), (0, "u", LONG),
]


@pytest.mark.parametrize("split_bytes", [1 << 20, 97])
def test_pages_come_back_from_the_archives(spark, split_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    folder = new_path(spark, "warc")
    write_warc(with_clashing_columns(pages, "digest", "refers_to"), folder, "2024-01-01T00:00:00Z", archive_bytes=500)
    found = read_warc(list_archives(spark, folder), split_bytes)
    pairs = rows(found.select(page_number(found.record_id).alias("id"), "record_type", page_number(found.refers_to).alias("to"), "payload_bytes", "payload_digest"))
    expected = []
    for page_id, _, html in PAGES:
        raw = (html or "").encode()
        revisit = html == LONG and page_id not in (0, None)
        expected.append((page_id, "revisit" if revisit else "response", 0 if revisit else None, len(raw), hashlib.sha256(raw).hexdigest()))
    assert pairs == sorted(expected, key=lambda r: tuple((v is not None, v) for v in r))
    payloads = {bytes(r[0]) for r in found.where("record_type = 'response'").select("payload").collect()}
    assert payloads == {(h or "").encode() for _, _, h in PAGES}


def test_large_records_and_damaged_bytes(spark):
    texts = [prose(i, 20_000, 10**9).encode() for i in range(12)]
    good = [record(i, "u", "d", t, "0", None) for i, t in enumerate(texts)]
    # Made up: stray bytes, a gzip member that is no WARC record, and a record that is cut off.
    content = b"\x1f\x8b\x08stray" + b"".join(good[:6]) + gzip.compress(b"something else") + b"".join(good[6:]) + good[0][:500]
    folder = new_path(spark, "warc")
    write_file(folder, "damaged.warc.gz", content)
    found = read_warc(list_archives(spark, folder), 50_000).select("record_id", "payload").collect()
    assert sorted(bytes(r.payload) for r in found) == sorted(texts)


def test_members_with_several_records(spark):
    texts = [b"first", b"", b"third\r\n\r\nWARC/1.0 in the text"]
    one_member = gzip.compress(b"".join(gzip.decompress(record(i, "u", "d", t, "0", None)) for i, t in enumerate(texts)))
    folder = new_path(spark, "warc")
    write_file(folder, "several.warc.gz", one_member * 2)
    assert sorted(bytes(r.payload) for r in read_warc(list_archives(spark, folder)).collect()) == sorted(texts * 2)


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_warc(write_warc(pages, new_path(spark, "warc"), "d")).count() == 0
