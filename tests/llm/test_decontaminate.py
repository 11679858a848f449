import random

from comparo.llm.decontaminate import ItemIndex, benchmark_hits
from tests.llm.helpers import documents, prose, rows, with_clashing_columns


def share(item, text, n=5):
    def words(t):
        return "".join(c if c.isalnum() else " " for c in t.lower()).split()

    n = min(n, len(words(item)))

    def of(t):
        return set(zip(*(words(t)[i:] for i in range(n))))

    own = of(item)
    return len(own & of(text)) / len(own) if own else 0


def test_finds_what_a_full_comparison_finds(spark):
    r = random.Random(1)
    items = [(i, prose(i, r.choice([3, 4, 5, 9, 30, 90]), 60)) for i in range(40)]
    texts = []
    for i in range(80):
        own = prose(100 + i, 300, 60).split()
        for _, item in r.sample(items, 2):
            cut = item.upper().split()
            for at in r.sample(range(len(cut)), len(cut) // 30 + i % 2):
                cut[at] = "changed"
            own[50:50] = ["(start)", *cut, "end."]
        texts.append(", ".join(own))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((d, i) for d, t in enumerate(texts) for i, item in items if share(item, t) >= 0.8)
    assert len(expected) > 40
    for block_bytes in (1 << 20, 500):  # one pass and several
        found = benchmark_hits(with_clashing_columns(documents(spark, texts), "item_id"), benchmark, block_bytes=block_bytes)
        assert rows(found, "doc_id", "item_id") == expected


def test_odd_rows(spark):
    item = "ein Satz aus der Prüfung, der LANG genug ist"
    benchmark = spark.createDataFrame([(1, item), (2, item), (None, item), (3, None), (4, ""), (5, "too short")], "item_id long, text string")
    docs = documents(spark, [(1, None), (2, ""), (3, "too short"), (4, item.upper()), (4, item), (None, item)])
    assert rows(benchmark_hits(docs, benchmark), "doc_id", "item_id") == sorted(
        [(d, i) for d in (4, 4, None) for i in (1, 2, None)], key=lambda p: tuple((v is not None, v) for v in p)
    )
    assert benchmark_hits(docs, benchmark.limit(0)).count() == 0
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0
    assert ItemIndex([]).search(b"any text of more than five words") == []


def test_marks_and_scripts_without_spaces(spark):
    # Items made up for the test.
    items = ["what's the boy's answer to that", "Which river is the longest one here", "法国的首都是哪座城市", "seven plus eight"]
    texts = ["He said: what’s the boy’s answer to that…", "“Which river is the longest one here”", "问题：法国的首都是哪座城市？", "(seven—plus eight)", "seven plus or eight", "法国的城市"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert rows(benchmark_hits(documents(spark, texts), benchmark), "doc_id", "item_id") == [(i, i) for i in range(4)]
