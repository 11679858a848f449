import datetime as dt

import pytest

from comparo.config import ANALYSIS
from comparo.operators.cleaning import clean_sales
from comparo.operators.streets import listing_street_sales, street_pattern_sales
from tests.helpers import listings, lots


def test_streets_are_found_by_pattern(spark):
    streets = ["rue du Salut", " SALOMON", "RUE DES ROSES", "PLACE DE LA RÉPUBLIQUE", None, "SAL SALE", "PASSAGE VASSAL"]
    rows = [(f"S{i}", 500_000.0, "Appartement", 50.0, "Vente", "2024-05-01", s) for i, s in enumerate(streets)]
    sales = clean_sales(lots(spark, rows), ANALYSIS)

    def found(*pattern):
        return sorted((r["id_mutation"], r["street"]) for r in street_pattern_sales(sales, *pattern).collect())

    assert found() == [("S0", "RUE DU SALUT"), ("S1", " SALOMON"), ("S5", "SAL SALE")]
    assert found("salut") == [] and found("^$") == [("S4", "")] and found("RÉP") == [("S3", "PLACE DE LA RÉPUBLIQUE")]


def test_listings_meet_the_sales_of_their_street_however_it_is_written(spark):
    day = dt.date(2024, 5, 1)
    rows = [
        ("75103", "RUE DE L'ÉTÉ", 10_000.0, None), ("75103", "rue  été", 12_000.0, day), ("75103", "Rue-de-l'Été", 11_000.0, dt.date(2023, 1, 1)),
        ("75103", "RUE ETES", 1.0, day), ("75104", "RUE ETE", 1.0, day), ("75103", None, 1.0, day), ("75103", "de la", 1.0, day),
    ]
    sold = spark.createDataFrame(rows, "arr string, adresse string, eur_per_m2 double, date_mutation date")
    listed = listings(spark, [
        {"id": "a", "arr": "75103", "street": "Rue d'Été", "price_eur": 1_210_000.0, "surface_m2": 100.0},
        {"id": "no ask", "arr": "75103", "street": "rue_ete"},
        {"id": "new", "arr": "75103", "street": "Улица 5", "price_eur": 1.0, "surface_m2": 1.0},
        {"id": "none", "arr": "75103", "street": "La"},
        {"id": "null", "arr": "75103"},
    ])
    found = {r["id"]: tuple(r)[3:] for r in listing_street_sales(listed, sold).collect()}
    assert found == {
        "a": ("RUE ETE", 3, 10_000.0, 11_000.0, 12_000.0, day, pytest.approx(10.0)),
        "no ask": ("RUE ETE", 3, 10_000.0, 11_000.0, 12_000.0, day, None),
        "new": ("УЛИЦА 5", 0, None, None, None, None, None),
        "none": (None, 0, None, None, None, None, None),
        "null": (None, 0, None, None, None, None, None),
    }
