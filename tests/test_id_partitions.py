import json
import re

from pyspark.sql import functions as F

from comparo.plans.jobs import run_ingest
from comparo.sources.id_partitions import PARTITION, PARTITIONS, that_may_hold, write_partitioned
from comparo.streaming.ingest_stream import IngestSink
from tests.helpers import listings

# Candidate listings are made up for the test.
OK = {"arr": "75103", "arr_name": "Paris 3rd", "price_eur": 900_000, "surface_m2": 90}


def _store(spark, path):
    write_partitioned(listings(spark, [{"id": f"S-{i}", "arr": "75103"} for i in range(300)] + [{"arr": "75103"}] * 5), path)
    return spark.read.parquet(path)


def _partitions_read(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan).group(1)
    return {int(n) for n in re.findall(r"\b\d+\b", re.sub(r"#\d+", "", filters))}


def test_an_upload_reads_only_the_partitions_of_its_ids(spark, scratch):
    store = _store(spark, f"{scratch}/store")
    assert store.count() == 305 and store.select(PARTITION).distinct().count() > PARTITIONS / 2
    upload = spark.createDataFrame([("S-7",), ("new",), (None,)], "id string")
    found = that_may_hold(store, upload)
    assert "S-7" in {r["id"] for r in found.collect()}
    expected = {r[0] for r in store.where("id = 'S-7'").select(PARTITION).collect()}
    assert expected <= _partitions_read(found) and len(_partitions_read(found)) <= 2
    assert that_may_hold(store, upload.where("id IS NULL")).count() == 0
    plain = store.drop(PARTITION)
    assert that_may_hold(plain, upload).count() == 305
    ids = IngestSink(store, f"{scratch}/stream").current_ids(spark, 0, upload)
    assert ids.count() == found.count()


def test_ingest_into_a_partitioned_store(spark, scratch):
    _store(spark, f"{scratch}/store")
    body = json.dumps([{**OK, "id": "S-7"}, {**OK, "id": "N-1"}, {**OK, "id": "N-2", "zone": 1}, 5])
    files = spark.createDataFrame([("a.json", 1, body)], "file_name string, batch_id long, body string").withColumn("received_at", F.current_timestamp())
    added = [run_ingest(spark, files, f"{scratch}/store", f"{scratch}/bad", scratch).added for _ in range(2)]
    assert added == [2, 0]
    store = spark.read.option("mergeSchema", True).parquet(f"{scratch}/store")
    assert store.count() == 307
    assert {r["id"] for r in that_may_hold(store, files.select(F.lit("N-2").alias("id"))).collect()} >= {"N-2"}
