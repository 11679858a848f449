from pyspark.sql import functions as F

from comparo.config import ANALYSIS
from comparo.operators.cleaning import clean_sales
from comparo.operators.scoring import (
    dated_premium_flags,
    listing_concerns,
    listing_strengths,
    listing_verdict_counts,
    needs_data_listings,
    score_listings,
    scored_manifest,
)
from comparo.plans.listings import price_position
from tests.helpers import listings, lots


def _sales(spark):
    # Five 100 m2 sales at 9,000 to 13,000 EUR/m2: p25 10,000, median 11,000, p75 12,000.
    rows = [(f"S{i}", p * 100.0, "Appartement", 100.0) for i, p in enumerate([9000, 10000, 11000, 12000, 13000])]
    rows.append(("SMALL", 700_000.0, "Appartement", 70.0))
    return clean_sales(lots(spark, rows))


def _ask(eur_m2, surface=100.0, **kw):
    return {"id": f"L{eur_m2}-{surface}", "arr": "75103", "price_eur": eur_m2 * surface, "surface_m2": surface, **kw}


def test_verdict_boundaries(spark):
    cases = {9199: "underpriced", 9200: "below-band", 9999: "below-band", 10000: "in-band", 12000: "in-band",
             12001: "above-band", 12960: "above-band", 12961: "overpriced"}
    lst = listings(spark, [_ask(a) for a in cases])
    got = {r["id"]: r for r in score_listings(lst, _sales(spark)).collect()}
    for ask, verdict in cases.items():
        assert got[f"L{ask}-100.0"]["verdict"] == verdict, ask
    assert got["L10000-100.0"]["premium_vs_median_pct"] == -9.1
    assert got["L12000-100.0"]["premium_vs_median_pct"] == 9.1
    r = got["L10000-100.0"]
    assert (r["dvf_band_p25"], r["dvf_band_median"], r["dvf_band_p75"], r["dvf_band_n"]) == (10000, 11000, 12000, 5)
    assert r["dvf_arr_n"] == 6 and r["dvf_band_label"] == "80-250 m²"


def test_bands_missing_district_and_needs_data(spark):
    lst = listings(
        spark,
        [
            _ask(11000, 300.0),
            {"id": "small", "arr": "75103", "price_eur": 790_000.0, "surface_m2": 79.0},
            {"id": "nosmall", "arr": "75103", "price_eur": 500_000.0, "surface_m2": 50.0},
            {"id": "elsewhere", "arr": "75199", "price_eur": 1e6, "surface_m2": 100.0},
            {"id": "nosurface", "arr": "75103", "price_eur": 1e6, "surface_m2": None, "needs_data": True},
            {"id": "nosurface-unflagged", "arr": "75103", "price_eur": 1e6, "surface_m2": None},
        ],
    )
    got = {r["id"]: r for r in score_listings(lst, _sales(spark)).collect()}
    assert got["L11000-300.0"]["dvf_band_label"] == "80-250 m²" and got["L11000-300.0"]["verdict"] == "in-band"
    assert got["small"]["dvf_band_label"] == "<80 m²" and got["small"]["dvf_band_n"] == 1
    assert got["elsewhere"]["verdict"] is None and got["elsewhere"]["dvf_arr_median"] is None
    assert got["nosurface"]["verdict"] == "needs-data"
    assert got["nosurface-unflagged"]["verdict"] is None
    assert len(got) == 6


def test_no_band_sales_gives_null_band(spark):
    sales = clean_sales(lots(spark, [("S", 1_000_000.0, "Appartement", 100.0)]))
    lst = listings(spark, [{"id": "x", "arr": "75103", "price_eur": 500_000.0, "surface_m2": 50.0}])
    r = score_listings(lst, sales).collect()[0]
    assert r["verdict"] is None and r["dvf_band_label"] is None and r["dvf_arr_n"] == 1


def test_flags_strengths_concerns(spark):
    lst = listings(
        spark,
        [
            _ask(12500, condition="Updated kitchen", exposure="North, double", floor=1, features=[], elevator=False,
                 dpe_class="E"),
            _ask(9000, condition="Perfect, good, light", floor=3, elevator=True, year_built=1880,
                 features=["cave", "balcony", "parking", "lift"], dpe_class="e"),
            _ask(9000, condition=None, floor=None, elevator=None, year_built=0, features=None),
        ],
    )
    sales = _sales(spark)
    flags = {r["pos"]: r for r in dated_premium_flags(lst, sales).collect()}
    assert flags[0]["dated"] and flags[0]["dated_premium"]
    assert not flags[2]["dated"] and not flags[2]["dated_premium"]
    con = {r["pos"]: r["concerns"] for r in listing_concerns(lst, sales).collect()}
    assert con[0] == ["north_facing", "low_floor_no_features", "no_elevator", "dated_premium", "poor_energy"]
    assert con[1] == [] and con[2] == []
    st = {r["pos"]: r["strengths"] for r in listing_strengths(lst).collect()}
    assert st[0] == ["double_exposure"]
    assert st[1] == ["elevator", "high_floor", "good_condition", "period_building", "cave", "balcony", "parking"]
    assert st[2] == []


def test_counts_needs_data_and_manifest(spark):
    lst = listings(spark, [_ask(9000), _ask(9000), {"id": "n", "arr": "75103", "price_eur": 1e6, "needs_data": True}])
    sales = _sales(spark)
    counts = {(r["arr"], r["verdict"]): r["n"] for r in listing_verdict_counts(lst, sales).collect()}
    assert counts == {("75103", "underpriced"): 2, ("75103", "needs-data"): 1}
    nd = needs_data_listings(lst, sales).collect()
    assert len(nd) == 1 and nd[0]["has_price"] and not nd[0]["has_surface"] and nd[0]["district_n"] == 6
    m = scored_manifest(lst, sales, "2026-05-21").collect()[0]
    assert str(m["as_of"]) == "2026-05-21" and m["n_listings"] == 3
    assert m["arr_stats"]["75103"]["n"] == 6


def test_price_position_strict_counts(spark):
    rows = [(f"S{i}", p * 100.0, "Appartement", 100.0) for i, p in enumerate([9000, 10000, 10000, 11000])]
    sales = clean_sales(lots(spark, rows), ANALYSIS)
    lst = listings(spark, [_ask(10000), _ask(10000, 50.0), _ask(8000), {"id": "z", "arr": "75110", "price_eur": 1.0, "surface_m2": 1.0},
                           {"id": "q", "arr": "75103", "price_eur": None, "surface_m2": 10.0}])
    got = {r["id"]: r for r in price_position(sales, lst).collect()}
    a = got["L10000-100.0"]
    assert (a["n"], a["pct_below"], a["pct_above"]) == (4, 25.0, 25.0)
    assert got["L10000-50.0"]["pct_below"] == 25.0
    assert (got["L8000-100.0"]["pct_below"], got["L8000-100.0"]["pct_above"]) == (0.0, 100.0)
    assert got["z"]["n"] == 0 and got["z"]["pct_below"] is None
    assert got["q"]["pct_below"] is None and got["q"]["n"] == 4
    assert price_position(sales, lst).count() == 5


def test_analysis_text(spark):
    from comparo.operators.scoring import listing_analysis_text

    lst = listings(
        spark,
        [
            _ask(12500, condition="dated finishes", condition_signals=["a", "b", "c", "d", "e"], floor=3,
                 notes="Visit on Saturday.", arr_name="Paris 3rd"),
            {"id": "n", "arr": "75103", "arr_name": "Paris 3rd", "price_eur": 1_000_000.0, "needs_data": True},
            {"id": "far", "arr": "75120", "arr_name": "Paris 20th", "price_eur": 1_000_000.0, "surface_m2": 100.0},
            {"id": "priceless", "arr": "75120", "surface_m2": 100.0},
        ],
    )
    got = {r["id"]: r["expert_analysis"] for r in listing_analysis_text(lst, _sales(spark)).collect()}
    text = got["L12500-100.0"].split("\n")
    assert text[:2] == ["- Price: 1,250,000 EUR", "- Per m2: 12,500 EUR"]
    assert "5 in Paris 3rd" in text[2] and "from 10,000 EUR to 12,000 EUR" in text[2]
    assert text[3].startswith("- Verdict: above-band, ") and text[4] == "- Against the median: +13.6%"
    assert "works" in text[5] and text[6] == "- In its favour: high floor" and "dated premium" in text[7]
    assert text[8:] == ["- Seen in photos: a; b; c; d", "- Remarks: Visit on Saturday."]
    assert got["n"].split("\n")[0] == "- Not valued: no surface" and "10,500 EUR from 6 sales" in got["n"]
    assert "Comparable sales: none" in got["far"]
    assert got["priceless"] == "- Not valued: no price"
