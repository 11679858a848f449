import datetime as dt

import pytest

from comparo.operators import trends

SALES = "arr string, date_mutation date, adresse string, numero int, eur_per_m2 double"


def _sales(spark, rows):
    return spark.createDataFrame([(a, d and dt.date.fromisoformat(d), s, n, p) for a, d, s, n, p in rows], SALES)


def test_quarterly_trend_compares_with_the_same_quarter_a_year_before(spark):
    sales = _sales(spark, [
        ("75103", "2022-01-31", "R", 1, 10_000.0),
        ("75103", "2022-03-01", "R", 1, 12_000.0),
        ("75103", "2023-02-01", "R", 1, 12_100.0),
        ("75103", "2023-04-01", "R", 1, 9_000.0),
        ("75103", None, "R", 1, 1.0),
        ("75104", "2022-02-01", "R", 1, 8_000.0),
    ])
    got = {(r["arr"], str(r["quarter"])): (r["n"], r["median"], r["year_change_pct"]) for r in trends.quarterly_price_trend(sales).collect()}
    assert got == {
        ("75103", "2022-01-01"): (2, 11_000.0, None),
        ("75103", "2023-01-01"): (1, 12_100.0, pytest.approx(10.0)),
        ("75103", "2023-04-01"): (1, 9_000.0, None),
        ("75104", "2022-01-01"): (1, 8_000.0, None),
    }


def test_buildings_ignore_case_and_outer_white_space_but_not_accents(spark):
    sales = _sales(spark, [
        ("75103", "2022-01-31", " rue de l'été ", 5, 10_000.0),
        ("75103", None, "RUE DE L'ÉTÉ", 5, 12_500.0),
        ("75103", "2023-01-31", "RUE DE L'ETE", 5, 1.0),
        ("75103", "2023-01-31", "RUE DE L'ÉTÉ", None, 1.0),
        ("75104", "2023-01-31", "RUE DE L'ÉTÉ", 5, 1.0),
        ("75103", "2023-01-31", "  ", 5, 1.0),
        ("75103", "2023-01-31", "  ", 5, 1.0),
    ])
    r, = trends.building_price_spread(sales).collect()
    assert tuple(r) == ("75103", "RUE DE L'ÉTÉ", 5, 2, 10_000.0, 12_500.0, 25.0, dt.date(2022, 1, 31), dt.date(2022, 1, 31))


def test_yearly_growth_runs_from_the_first_to_the_last_year(spark):
    sales = _sales(spark, [
        ("75103", "2020-01-31", "R", 1, 10_000.0),
        ("75103", "2021-01-31", "R", 1, 50_000.0),
        ("75103", "2022-01-31", "R", 1, 12_100.0),
        ("75104", "2022-01-31", "R", 1, 12_100.0),
    ])
    got = {r["arr"]: r["delivered_pct"] for r in trends.yearly_growth(sales).collect()}
    assert got == {"75103": pytest.approx(10.0), "75104": None}


def test_resold_apartments_follow_the_latest_earlier_sale(spark):
    rows = [
        ("A", "2020-01-01", " rue x", 5, 49.6, 100_000.0),
        ("B", "2021-01-01", "RUE X", 5, 50.4, 110_000.0),
        ("C", "2021-01-01", "RUE X", 5, 50.0, 200_000.0),
        ("D", "2021-03-02", "RUE X", 5, 50.0, 220_000.0),
        ("E", "2022-01-01", "RUE X", 5, 50.51, 1.0),  # another size
        ("F", "2022-01-01", "RUE X", 6, 50.0, 1.0),  # another building
        ("G", None, "RUE X", 5, 50.0, 1.0),
    ]
    sales = spark.createDataFrame(
        [("75103", i, d and dt.date.fromisoformat(d), s, n, m, p) for i, d, s, n, m, p in rows],
        "arr string, id_mutation string, date_mutation date, adresse string, numero int, surface double, valeur_fonciere double",
    )
    found = {r["id_mutation"]: (r["previous_id"], r["size"], r["days"], r["change_pct"], r["yearly_pct"]) for r in trends.resold_apartments(sales).collect()}
    assert found == {
        "B": ("A", 50, 366, pytest.approx(10.0), pytest.approx((1.1 ** (365 / 366) - 1) * 100)),
        "C": ("A", 50, 366, pytest.approx(100.0), pytest.approx((2 ** (365 / 366) - 1) * 100)),
        "D": ("C", 50, 60, pytest.approx(10.0), None),
    }
