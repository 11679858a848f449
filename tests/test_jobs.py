import json
import os

from pyspark.sql import functions as F

from comparo.config import SCORING
from comparo.operators.cleaning import clean_sales
from comparo.operators.documents import uploaded_listing_documents, with_members
from comparo.plans.jobs import publish_reports, run_ingest, run_ingest_and_rescore, run_market_analysis, run_scoring_export
from comparo.sources.writers import read_report, write_report
from tests.helpers import listings, lots

# Candidate listings are made up for the test.
OK = {"id": "J-1", "arr": "75103", "arr_name": "Paris 3rd", "price_eur": 900_000, "surface_m2": 90,
      "url": "https://example.test/j1", "title": "Two rooms", "features": ["balcony", "lift"], "keys_with": "the caretaker"}


def test_market_analysis_and_export(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    run_market_analysis(spark, root, f"{scratch}/market")
    sales = spark.read.parquet(f"{scratch}/market/sales_analysis")
    dates = [r["date_mutation"] for r in sales.collect()]
    known = [d for d in dates if d is not None]
    assert known == sorted(known) and all(d is None for d in dates[len(known):])
    bucket = spark.read.option("header", True).csv(f"{scratch}/market/summary_by_bucket")
    assert bucket.count() == spark.read.parquet(f"{root}/districts.parquet").count() * 5
    run_scoring_export(spark, root, f"{scratch}/export", "2026-05-21")
    docs = spark.read.json(f"{scratch}/export/listings")
    assert docs.count() == spark.read.parquet(f"{root}/listing_store.parquet").count()
    keys = ["batch_id", "pos", "id"]
    assert docs.join(spark.read.parquet(f"{root}/listing_store.parquet"), keys, "left_anti").where("id IS NOT NULL").isEmpty()
    assert "expert_analysis" in docs.columns and "url_kind" in docs.columns


def test_ingest_dry_run_then_run_then_rerun(spark, scratch):
    store_path = f"{scratch}/store"
    listings(spark, [{"id": "S-1", "arr": "75103"}]).write.parquet(store_path)
    body = json.dumps([OK, {**OK, "id": "S-1"}, 7])
    files = spark.createDataFrame(
        [("a.json", 1, body), ("b.json", 2, "[oops")], "file_name string, batch_id long, body string"
    ).withColumn("received_at", F.current_timestamp())
    args = (store_path, f"{scratch}/quarantine", f"{scratch}/staging")
    dry = run_ingest(spark, files, *args, dry_run=True)
    assert (dry.added, dry.quarantined) == (1, 1)
    assert spark.read.parquet(store_path).count() == 1 and not os.path.exists(f"{scratch}/quarantine")
    first = run_ingest(spark, files, *args)
    assert first.added == 1 and spark.read.parquet(store_path).count() == 2
    again = run_ingest(spark, files, *args)
    assert again.added == 0 and spark.read.parquet(store_path).count() == 2
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1
    row = spark.read.option("mergeSchema", True).parquet(store_path).where("id = 'J-1'").first()
    assert (row["url"], row["title"], row["features"]) == (OK["url"], OK["title"], OK["features"])
    assert json.loads(row["raw_json"])["keys_with"] == "the caretaker"


def _documents(path):
    names = sorted(n for n in os.listdir(path) if n.startswith("part"))
    return [json.loads(line) for n in names for line in open(f"{path}/{n}", encoding="utf-8")]


def test_ingest_scoring_and_export_in_one_run(spark, scratch):
    store = f"{scratch}/store"
    listings(spark, [{"id": "S-1", "arr": "75103", "price_eur": 2_000_000.0, "surface_m2": 100.0, "title": "Été"}]).write.parquet(store)
    upload = {**OK, "verdict": "mine", "zone": {"a": [1, None, "é"]}, "notes": None}
    files = spark.createDataFrame([("a.json", 1, json.dumps([upload, {**OK, "id": "S-1"}, 7])), ("b.json", 2, "[oops")], "file_name string, batch_id long, body string")
    files = files.withColumn("received_at", F.current_timestamp())
    sales = clean_sales(lots(spark, [("A", 1_000_000.0, "Appartement", 100.0)]), SCORING)
    args = (spark, files, sales, store, f"{scratch}/out")
    expected = [("added", "a.json", 1, 0, "J-1", "in-band"), ("stored", "", 0, 0, "S-1", "overpriced")]

    def rows(df):
        return sorted(map(tuple, df.select("origin", "file_name", "batch_id", "pos", "id", "verdict").collect()))

    assert rows(run_ingest_and_rescore(*args, dry_run=True)) == expected
    assert spark.read.parquet(store).count() == 1 and not os.path.exists(f"{scratch}/out")
    for _ in range(2):  # the second run adds nothing
        assert rows(run_ingest_and_rescore(*args)) == expected
        assert spark.read.parquet(store).count() == 2 and spark.read.parquet(f"{scratch}/out/quarantine").count() == 1
        added, stored = sorted(_documents(f"{scratch}/out/listings"), key=lambda d: d["id"])
        assert {n: added[n] for n in upload if n not in ("url", "verdict")} == {n: v for n, v in upload.items() if n not in ("url", "verdict")}
        assert (added["verdict"], stored["verdict"], stored["title"], stored["floor"]) == ("in-band", "overpriced", "Été", None)


def test_uploaded_documents_keep_every_member(spark):
    element = {**OK, "verdict": "mine", "dvf_arr_n": "x", "zone": {"a": [1, None, "é"]}, "empty": "", "none": None, "needs_data": "yes"}
    body = json.dumps([3, element])[:-2] + ', "twice": 1, "twice": 2.50}]'
    files = spark.createDataFrame([("a.json", 1, body)] * 2, "file_name string, batch_id long, body string").withColumn("received_at", F.current_timestamp())
    sales = clean_sales(lots(spark, [("A", 1_000_000.0, "Appartement", 100.0)]), SCORING)
    r, = uploaded_listing_documents(files, sales).collect()
    values = {"price_per_m2": 10_000, "dvf_arr_median": 10_000, "dvf_arr_n": 1, "dvf_band_label": "80-120", "dvf_band_median": 10_000,
              "dvf_band_p25": 10_000, "dvf_band_p75": 10_000, "dvf_band_n": 1, "verdict": "in-band", "premium_vs_median_pct": 0.0}
    found = json.loads(r["document"])
    assert found | {"dvf_band_label": "80-120"} == {**element, "twice": 2.5, **values}
    assert r["kept_names"] == sorted([*element, "twice"]) and (r["pos"], r["verdict"], r["premium_vs_median_pct"]) == (1, "in-band", 0.0)


def test_reports_are_replaced_and_read_back(spark, data_dir, scratch):
    for _ in range(2):
        got = {r["report"]: r for r in publish_reports(spark, f"{data_dir}/sf0.001", f"{scratch}/reports").collect()}
    assert len(got) == 15
    assert got["bucket_median_matrix"]["n_rows"] == 5 and got["bucket_median_matrix"]["columns"][0] == "surface_bucket"
    assert got["district_comparison"]["n_rows"] == spark.read.parquet(f"{data_dir}/sf0.001/districts.parquet").count()


def test_report_texts_come_back_unchanged(spark, scratch):
    texts = ['a, "b"', " é ", "two\nlines", "back\\slash", 'ends in \\"', "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    write_report(rows, f"{scratch}/texts")
    assert {int(r["n"]): r["text"] for r in read_report(spark, f"{scratch}/texts").collect()} == dict(enumerate(texts))
    write_report(rows.where("n > 99"), f"{scratch}/none")
    assert read_report(spark, f"{scratch}/none").columns == ["n", "text"] and read_report(spark, f"{scratch}/none").isEmpty()


def test_added_members_are_worked_out_once_per_document(spark):
    # Spark refuses a Python function that would run for every member.
    length = F.udf(len, "int")
    source = spark.createDataFrame([('{"a": 1, "n": "old", "b": null}',)], "json string")
    r, = source.select(with_members(F.col("json"), {"n": length("json"), "none": F.lit(None).cast("string")})).collect()
    assert json.loads(r[0]) == {"a": 1, "b": None, "n": 31, "none": None}
