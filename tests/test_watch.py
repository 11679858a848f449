import json
import random

import pytest
from pyspark.sql import functions as F

from comparo.config import SCORING
from comparo.operators import economics, scoring, watch
from comparo.operators.cleaning import clean_sales
from tests.helpers import listings, lots

# Listings and uploads are made up for the test.
OK = {"id": "N-1", "arr": "75103", "arr_name": "Paris 3rd", "price_eur": 900_000, "surface_m2": 90}


def _files(spark, bodies):
    rows = [(name, batch, "2024-01-01 10:00:00", body if isinstance(body, str) else json.dumps(body)) for name, batch, body in bodies]
    df = spark.createDataFrame(rows, "file_name string, batch_id long, received_at string, body string")
    return df.withColumn("received_at", F.col("received_at").cast("timestamp"))


def test_price_changes_follow_the_store_and_then_the_uploads(spark):
    store = listings(spark, [{"id": "S", "price_eur": 100_000.0}, {"id": "S", "price_eur": 800_000.0}, {"id": "S"}])
    down, back = {**OK, "id": "S", "price_eur": 600_000}, {**OK, "id": "S", "price_eur": 800_000}
    files = _files(spark, [("b.json", 2, [back, OK]), ("a.json", 1, [down, down, {**OK, "id": "S", "price_eur": "1"}]), ("a.json", 1, [down, down, {}])])
    got = watch.listing_price_changes(files, store).orderBy("change_no").collect()
    assert [(r["file_name"], r["pos"], r["change_no"], r["old_price"], r["new_price"], r["change_pct"]) for r in got] == [
        ("a.json", 0, 1, 800_000.0, 600_000.0, -25.0),
        ("b.json", 0, 2, 600_000.0, 800_000.0, pytest.approx(100 / 3)),
    ]


def test_reposts_agree_with_a_search_of_all_pairs(spark):
    rng = random.Random(5)
    rows = [
        {"id": f"L-{rng.randrange(150)}", "arr": rng.choice(["75103", "75104", None]), "source": rng.choice("AB"),
         "price_eur": rng.choice([None, 0.0, 1.0, 500_000.0, float(rng.randrange(400_000, 450_000))]), "surface_m2": rng.choice([None, 0.5, 1.0, 50.0, 51.0, 52.4])}
        for _ in range(300)
    ]
    want = {}
    for i, a in enumerate(rows):
        p, s = a["price_eur"], a["surface_m2"]
        if not p or not s or not a["arr"]:
            continue
        window = [int(p * 0.98), int(p * 1.02), max(1, int(s * 0.95)), int(s * 1.05)]
        hits = [b for b in rows if b["arr"] == a["arr"] and b["source"] != a["source"] and b["price_eur"] is not None and b["surface_m2"] is not None
                and window[0] <= b["price_eur"] <= window[1] and window[2] <= b["surface_m2"] <= window[3]]
        if hits:
            want[i] = (len({b["id"] for b in hits}), min(b["price_eur"] for b in hits))
    got = {r["pos"]: (r["n_matches"], r["lowest_price"]) for r in watch.reposted_listings(listings(spark, rows)).collect()}
    assert got == want and len(want) > 50


def test_reposts_count_an_id_with_several_offers_once(spark):
    flat = {"arr": "75103", "price_eur": 500_000.0, "surface_m2": 50.0}
    rows = [{**flat, "id": "mine", "source": "A"}, {**flat, "id": "twice", "source": "B"},
            {**flat, "id": "twice", "source": "B", "price_eur": 495_000.0}, {**flat, "id": "once", "source": "C"}]
    got = {r["pos"]: (r["n_matches"], r["lowest_price"]) for r in watch.reposted_listings(listings(spark, rows)).collect()}
    assert got == {0: (2, 495_000.0), 1: (2, 500_000.0), 2: (2, 500_000.0), 3: (2, 495_000.0)}


def test_verdict_changes_with_the_newest_registry_year(spark):
    old = [(f"O{i}", 1_000_000.0, "Appartement", 100.0, "Vente", "2023-03-01", "R", 2, "dvf_75103_2023.csv") for i in range(3)]
    new = [(f"N{i}", 2_000_000.0, "Appartement", 100.0, "Vente", "2024-03-01", "R", 2, "dvf_75103_2024.csv") for i in range(9)]
    store = listings(spark, [
        {"id": "changes", "arr": "75103", "price_eur": 1_000_000.0, "surface_m2": 100.0},
        {"id": "stays", "arr": "75103", "price_eur": 500_000.0, "surface_m2": 100.0},
        {"id": "no ask", "arr": "75103"},
    ])
    r, = watch.verdict_changes(store, lots(spark, old + new), lambda rows: clean_sales(rows, SCORING)).collect()
    assert tuple(r)[2:] == ("changes", "in-band", "underpriced", 10_000.0, 20_000.0, 3, 12)


def test_rescoring_values_stored_and_added_rows_alike(spark):
    sales = clean_sales(lots(spark, [("A", 1_000_000.0, "Appartement", 100.0)]), SCORING)
    store = listings(spark, [{"id": "S", "arr": "75103", "price_eur": 900_000.0, "surface_m2": 90.0}])
    files = _files(spark, [("a.json", 7, [OK, {**OK, "id": "S"}, {**OK, "id": "N-2", "arr": "75199", "needs_data": True}, 5])])
    got = watch.ingest_and_rescore(files, store, sales).orderBy("origin", "pos").collect()
    assert [(r["origin"], r["file_name"], r["pos"], r["id"], r["verdict"], r["dvf_arr_median"]) for r in got] == [
        ("added", "a.json", 0, "N-1", "in-band", 10_000),
        ("added", "a.json", 2, "N-2", "needs-data", None),
        ("stored", "", 0, "S", "in-band", 10_000),
    ]


def test_selection_is_numbered_from_the_cheapest(spark):
    sales = clean_sales(lots(spark, [("A", 1_000_000.0, "Appartement", 100.0)]), SCORING)
    store = listings(spark, [
        {"id": "b", "arr": "75103", "price_eur": 600_000.0, "surface_m2": 100.0},
        {"id": "a", "arr": "75103", "price_eur": 500_000.0, "surface_m2": 100.0},
        {"id": "tie", "arr": "75103", "price_eur": 500_001.0, "surface_m2": 100.0},
        {"id": "dear", "arr": "75103", "price_eur": 3_000_000.0, "surface_m2": 100.0},
        {"id": "no ask", "arr": "75103"},
    ])
    got = scoring.listing_selection(store, sales).orderBy("position").collect()
    assert [(r["position"], r["id"]) for r in got] == [(1, "a"), (2, "tie"), (3, "b")]
    assert scoring.listing_selection(store, sales, arrs=["75104"]).count() == 0


def test_owning_case_against_delivered_growth(spark):
    values = [("maintenance_rate", 0, 0.01), ("wealth_tax_rate", 0, 0.0), ("notary_rate", 0, 0.1), ("opportunity_rate", 0, 0.02),
              ("rent_eur_m2_month", 0, 1.0), ("rent_eur_m2_month", 1, 10.0), ("rent_eur_m2_month", 2, 99.0)]
    sc = economics.load_scenarios(spark.createDataFrame([(k, f"{k} {o}", o, v) for k, o, v in values], "kind string, label string, ordinal int, value double"))
    costs = {"price_eur": 1_000_000.0, "surface_m2": 100.0, "charges_yr_eur": 1_000.0, "taxe_fonciere_eur": 1_000.0}
    store = listings(spark, [{"id": "a", "arr": "75103", **costs}, {"id": "b", "arr": "75104", **costs}, {"id": "c", "arr": "75103", **costs, "charges_yr_eur": None}, {"id": "d"}])
    growth = spark.createDataFrame([("75103", 2.5)], "arr string, delivered_pct double")
    got = {r["id"]: tuple(r)[3:] for r in economics.listing_owning_case(store, growth, sc).collect()}
    # 12,000 to hold it and 22,000 of lost returns, against 12,000 of rent.
    assert got == {
        "a": (pytest.approx(34_000.0), 12_000.0, pytest.approx(2.2), 2.5, True),
        "b": (pytest.approx(34_000.0), 12_000.0, pytest.approx(2.2), None, None),
        "c": (None, 12_000.0, None, 2.5, None),
    }
