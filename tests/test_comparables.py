import datetime as dt
import random

from comparo.operators.comparables import listing_comparables
from tests.helpers import listings

SALES = "arr string, id_mutation string, date_mutation date, numero int, adresse string, surface double, eur_per_m2 double"


def _brute(rows, sales):
    out = {}
    for i, r in enumerate(rows):
        if r.get("surface_m2") is None:
            continue
        near = [(round(abs(s[5] - r["surface_m2"]), 2), -(s[2].toordinal() if s[2] else 0), s[1]) for s in sales if s[0] == r["arr"]]
        for rank, (gap, _, sale) in enumerate(sorted(near)[:5], 1):
            out[i, rank] = (sale, gap)
    return out


def test_closest_sales_match_a_full_comparison(spark):
    rng = random.Random(5)
    days = [None, *(dt.date(2023, 1, 1) + dt.timedelta(d) for d in range(4))]
    # Few surfaces with many sales each, close decimals, and a district with fewer than five sales.
    surfaces = [20.0, 20.004, 20.008, 20.012, 20.1, 33.3, 33.31, 33.32, 48.0, 90.0, *(50 + i / 128 for i in range(12))]
    sales = [("75103", f"s{i:03}", rng.choice(days), 1, "R", rng.choice(surfaces), 10_000.0) for i in range(150)]
    sales += [("75104", "t1", None, None, None, 30.0, 8_000.0), ("75104", "t2", None, None, None, 31.0, 8_000.0)]
    wanted = [5.0, 20.0, 20.006, 33.31, 40.0, 50.05, 500.0, None, 20.0]
    rows = [{"arr": "75103", "surface_m2": x, "price_eur": 1e5} for x in wanted]
    rows += [{"arr": "75104", "surface_m2": 30.5}, {"arr": "75105", "surface_m2": 30.5}]
    got = listing_comparables(listings(spark, rows), spark.createDataFrame(sales, SALES)).collect()
    assert {(r["pos"], r["rank"]): (r["id_mutation"], r["surface_gap"]) for r in got} == _brute(rows, sales)
    assert len(got) == len(_brute(rows, sales))
    assert {r["ask_gap_pct"] for r in got if r["pos"] == 9} == {None}
    assert {round(r["ask_gap_pct"], 6) for r in got if r["pos"] == 1} == {-50.0}
