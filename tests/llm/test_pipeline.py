import tempfile

import corpus_pipeline
from comparo.functions.staging import stage
from tests.llm.helpers import documents, prose, rows


def test_every_stage_takes_effect(spark):
    item, copy = prose(900, 40), prose(901, 120, 10**6)
    texts = [f"Site menu\n{prose(i, 60, 10**6)}" for i in range(40)]
    texts += [copy, copy.replace(" ", "  "), f"{prose(902, 50)} {item} {prose(903, 50)}", None, ""]
    texts += [" ".join(f"W{i}X{j}!!" for j in range(50)) for i in range(20)]
    docs = documents(spark, texts)
    root = tempfile.mkdtemp(prefix="run-pipeline-", dir="/tmp")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(i, int(i < 45), 0) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")

    kept, ids = docs, []
    for _, apply in corpus_pipeline.STAGES:
        kept = stage(apply(spark, kept, root))
        ids.append({r[0] for r in kept.select("doc_id").collect()})
        if apply is not corpus_pipeline.STAGES[-1][1]:
            assert kept.columns == docs.columns
    good, lines, single, clean, packed = ids
    assert good == lines and set(range(43)) <= good and not good & set(range(45, 65))
    assert lines - single == {41, 44} and single - clean == {42} and packed == clean
    final = corpus_pipeline.run(spark, root)
    assert {r[0] for r in final.select("doc_id").collect()} == packed


def test_rows_are_dropped_by_themselves_not_by_their_id(spark, scratch):
    item, copy = prose(900, 40), prose(901, 120, 10**6)
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(None, item), (3, "clean"), (3, f"so {item}"), (None, "clean"), (4, None)])
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert clean.columns == docs.columns and rows(clean, "doc_id", "text") == [(None, "clean"), (3, "clean"), (4, None)]
    docs = documents(spark, [(None, copy), (6, copy), (5, copy), (5, prose(902, 120, 10**6)), (None, ""), (None, None)])
    single = corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text or "") for r in single.collect()) == sorted([(0, ""), (5, copy), (5, prose(902, 120, 10**6))])
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs.limit(0), scratch).count() == 0
