import pytest

from comparo.operators import economics

# The published single-property scenario: 186.08 m2 asking 2,000,000.
SCENARIOS = [
    ("price_target", 0, 9500.0), ("price_target", 1, 10500.0), ("price_target", 2, None),
    ("renovation_budget", 0, 0.0), ("renovation_budget", 1, 100_000.0), ("renovation_budget", 2, 300_000.0),
    ("renovation_budget", 3, 600_000.0),
    ("rent_eur_m2_month", 0, 25.0), ("rent_eur_m2_month", 1, 30.0), ("rent_eur_m2_month", 2, 35.0),
    ("growth_rate", 0, -0.005), ("growth_rate", 1, 0.01), ("growth_rate", 2, 0.03),
    ("hold_years", 0, 5.0), ("hold_years", 1, 10.0),
    ("notary_rate", 0, 0.075), ("exit_fee_rate", 0, 0.04), ("maintenance_rate", 0, 0.005),
    ("wealth_tax_rate", 0, 0.005), ("vacancy_rate", 0, 0.08), ("management_rate", 0, 0.07),
    ("rental_tax_rate", 0, 0.30), ("opportunity_rate", 0, 0.04),
]


@pytest.fixture()
def setup(spark):
    sv = spark.createDataFrame([(k, o, v, k) for k, o, v in SCENARIOS], "kind string, ordinal int, value double, label string")
    props = spark.createDataFrame(
        [("p", 2_000_000.0, 186.08, 4582.0, 3335.0, 1200.0), ("nosurf", 1e6, None, 1.0, 1.0, 1.0),
         ("notax", 1e6, 50.0, 1.0, None, 1.0)],
        "id string, price_eur double, surface_m2 double, charges_yr_eur double, taxe_fonciere_eur double, insurance_yr_eur double",
    )
    sc = economics.load_scenarios(sv)
    return props, sc, economics.priced(props, sc)


def _full_ask(df, **keys):
    rows = [r for r in df.collect() if r["id"] == "p" and r["price_ordinal"] == 2]
    return [r for r in rows if all(r[k] == v for k, v in keys.items())]


def test_published_rows_at_full_ask(setup):
    props, sc, pr = setup
    a = _full_ask(economics.acquisition_costs(pr, sc), renovation_ordinal=2)[0]
    assert (a["notary"], a["all_in"], a["all_in_per_m2"]) == (150_000, 2_450_000, 13_166)
    c = _full_ask(economics.carrying_costs(pr, sc))[0]
    assert (c["annual"], c["monthly"]) == (29_117, 2_426)
    r = _full_ask(economics.rental_yields(pr, sc), rent_ordinal=1)[0]
    assert (r["gross"], r["effective"], r["cost"], r["pre_tax"], r["post_tax"]) == (66_989, 61_630, 33_431, 28_199, 19_739)
    assert (r["gross_yield_pct"], r["net_yield_pct"], r["post_tax_yield_pct"]) == (3.12, 1.31, 0.92)
    e = _full_ask(economics.exit_returns(pr, sc), growth_ordinal=2, hold_ordinal=1)[0]
    assert (e["exit"], e["net"], e["basis"], e["gain"], e["annual_return_pct"]) == (2_687_833, 2_580_319, 2_150_000, 430_319, 1.84)
    b = {x["hold_ordinal"]: x["break_even_pct"] for x in _full_ask(economics.break_even_growth(pr, sc))}
    assert b == {0: 2.29, 1: 1.14}
    v = _full_ask(economics.buy_vs_rent(pr, sc))[0]
    assert (v["opportunity"], v["own"], v["rent"], v["gap"], v["growth_needed_pct"]) == (86_000, 115_117, 66_989, 48_128, 2.41)


def test_row_counts_and_nulls(setup):
    props, sc, pr = setup
    assert economics.price_scenarios(props, sc).count() == 9
    assert pr.where("id = 'nosurf'").count() == 0
    assert len(_full_ask(economics.exit_returns(pr, sc))) == 6
    notax = [r for r in economics.carrying_costs(pr, sc).collect() if r["id"] == "notax"]
    assert notax and all(r["annual"] is None for r in notax)


def test_break_even_growth_gives_zero_gain(spark, setup):
    props, sc, pr = setup
    rate = (2_150_000 / 0.96 / 2_000_000) ** (1 / 5) - 1
    sc2 = economics.Scenarios(sc.rates, {**sc.dims, "growth_rate": [(0, rate)], "hold_years": [(0, 5.0)]})
    e = _full_ask(economics.exit_returns(pr, sc2))[0]
    assert e["gain"] == 0


def test_loss_and_negative_gap(spark):
    sv = spark.createDataFrame([(k, o, v, k) for k, o, v in SCENARIOS], "kind string, ordinal int, value double, label string")
    sc = economics.load_scenarios(sv)
    sc = economics.Scenarios(sc.rates, {**sc.dims, "growth_rate": [(0, -1.0)]})
    props = spark.createDataFrame([("cheap", 100_000.0, 100.0, 50_000.0, 0.0, 0.0)],
                                  "id string, price_eur double, surface_m2 double, charges_yr_eur double, taxe_fonciere_eur double, insurance_yr_eur double")
    pr = economics.priced(props, sc)
    ry = [r for r in economics.rental_yields(pr, sc).collect() if r["price_ordinal"] == 2]
    assert all(r["pre_tax"] == r["post_tax"] < 0 for r in ry)
    ex = [r for r in economics.exit_returns(pr, sc).collect() if r["price_ordinal"] == 2]
    assert all(r["annual_return_pct"] is None for r in ex)


def test_renovation_headroom_per_budget(spark):
    sc = economics.Scenarios({"notary_rate": 0.08}, {"renovation_budget": [(0, 0.0), (1, 120_000.0), (2, 120_001.0), (3, None)]})
    rows = [(1, 0, "a", 1_000_000.0, 100.0, 12_000.0), (1, 1, "unknown", 1_000_000.0, 100.0, None), (1, 2, "free", 0.0, 100.0, 12_000.0), (1, 3, None, 1e6, None, 1.0)]
    listed = spark.createDataFrame(rows, "batch_id long, pos int, id string, price_eur double, surface_m2 double, _band_p75 double")
    found = {(r["pos"], r["renovation_ordinal"]): (r["all_in_per_m2"], r["headroom"], r["worthwhile"]) for r in economics.renovation_headroom(listed, sc).collect()}
    assert found == {
        (0, 0): (10_800.0, 120_000.0, True), (0, 1): (12_000.0, 0.0, True), (0, 2): (12_000.01, -1.0, False),
        (1, 0): (10_800.0, None, None), (1, 1): (12_000.0, None, None), (1, 2): (12_000.01, None, None),
    }
