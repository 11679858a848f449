"""Market figures of a few made-up sales, against values worked out by hand."""

import json
import math
import statistics

import pytest

from comparo.config import REGISTRY_COLUMNS
from comparo.operators import distributions, market, registry, streets
from tests.helpers import listings

SALES = "id_mutation string, arr string, surface double, eur_per_m2 double, valeur_fonciere double, adresse string, numero int, date_mutation date"
#: Surfaces lie on the edges of the size buckets and bands.
ROWS = [("A", "75101", 49.99, 10_000), ("B", "75101", 50, 11_000), ("C", "75101", 79.99, 12_000), ("D", "75101", 80, 13_000), ("E", "75101", 120, 14_000),
        ("F", "75101", 200, 20_000), ("G", "75101", 250, 30_000), ("H", "75101", 250.01, 40_000), ("I", "75102", 100, 9_000), ("J", "75199", 100, 13_500)]


def sales(spark, rows):
    """Sales from ``(id, arr, surface, eur_per_m2[, street])``."""
    return spark.createDataFrame([(i, arr, float(s), float(u), float(s * u), street[0] if street else None, 1, None) for i, arr, s, u, *street in rows], SALES)


@pytest.fixture(scope="module")
def sold(spark):
    return sales(spark, ROWS).cache()


@pytest.fixture(scope="module")
def districts(spark):
    return spark.createDataFrame([("75101", "First"), ("75102", "Second"), ("75103", "Third")], "arr string, label string")


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_buckets_close_on_the_left_and_empty_ones_stay(sold, districts):
    found = {r[:2]: r[2:] for r in rows(market.bucket_summary(sold, districts), "arr", "surface_bucket", "n", "median", "mean", "p25", "p75", "median_surface")}
    assert len(found) == 15
    assert found["75101", "<50"] == (1, 10_000, 10_000, 10_000, 10_000, 49.99)
    assert found["75101", "50-80"] == (2, 11_500, 11_500, 11_250, 11_750, 64.995)
    assert found["75101", "80-120"][:2] == (1, 13_000) and found["75101", "120-200"][:2] == (1, 14_000)
    assert found["75101", "200+"] == (3, 30_000, 30_000, 25_000, 35_000, 250)
    assert found["75102", "<50"] == found["75103", "200+"] == (None,) * 6


def test_district_comparisons_keep_districts_without_sales(sold, districts):
    columns = "arr", "label", "n", "median", "mean", "p10", "p25", "p75", "p90"
    first, second, third = rows(market.district_comparison(sold, districts), *columns, "pct_above_subject")
    assert first == ("75101", "First", 8, 13_500, 18_750, 10_700, 11_750, 22_500, 33_000, 87.5)
    assert second == ("75102", "Second", 1, *[9_000] * 6, 0) and third == ("75103", "Third", 0, *[None] * 7)
    assert rows(market.subject_band_comparison(sold, districts), "arr", "n", "median") == [("75101", 1, 14_000), ("75102", 0, None), ("75103", 0, None)]
    assert rows(market.wide_band_comparison(sold, districts), "arr", "n", "median") == [("75101", 4, 17_000), ("75102", 1, 9_000), ("75103", 0, None)]


def test_matrices_have_a_row_per_bucket(sold, districts):
    medians = [tuple(r) for r in market.bucket_median_matrix(sold, districts).collect()]
    assert medians == [("<50", 10_000, None, None), ("50-80", 11_500, None, None), ("80-120", 13_000, 9_000, None), ("120-200", 14_000, None, None), ("200+", 30_000, None, None)]
    counts = [tuple(r) for r in market.bucket_count_matrix(sold, districts).collect()]
    assert counts == [("<50", 1, None, None), ("50-80", 2, None, None), ("80-120", 1, 1, None), ("120-200", 1, None, None), ("200+", 3, None, None)]


def test_summary_benchmarks_and_order_of_districts(sold):
    found = dict(rows(market.market_summary(sold.where("arr = '75102'")), "metric", "value"))
    assert found == {"n_sales": 1, "median_price": 900_000, "median_surface": 100} | {m: 9_000 for m in ("median_eur_per_m2", "mean_eur_per_m2", "p10", "p25", "p75", "p90")}
    assert rows(market.district_benchmarks(sold), "arr", "n", "median", "p25", "p75")[0] == ("75101", 8, 13_500, 11_750, 22_500)
    # 250 m2 is in the wide band, 250.01 in none.
    assert rows(market.band_benchmarks(sold.where("arr = '75101'")), "n", "median", "p10") == [(3, 11_000, 10_200), (4, 17_000, 13_300)]
    assert rows(market.district_gradient(sold), "position", "arr", "median") == [(1, "75102", 9_000), (2, "75101", 13_500), (3, "75199", 13_500)]


def test_gap_of_a_property_to_every_district(spark):
    properties = spark.createDataFrame([("P", 1_100_000.0, 100.0), ("none", None, 100.0), ("zero", 5.0, 0.0)], "id string, price_eur double, surface_m2 double")
    medians = spark.createDataFrame([("75101", 10_000.0), ("75102", 12_500.0), ("75103", None)], "arr string, median double")
    found = rows(market.subject_gap(properties, medians), "id", "arr", "ask", "band_median", "gap_pct")
    assert [(*r[:4], r[4] and round(r[4], 9)) for r in found] == [("P", "75101", 11_000, 10_000, 10), ("P", "75102", 11_000, 12_500, -12), ("P", "75103", 11_000, None, None)]


def test_histogram_spans_the_pooled_range(spark, sold):
    even = sales(spark, [(f"S{i}", "75101", 100, 5_000 + 100 * i) for i in range(101)])
    assert rows(distributions.pooled_range(even), "n", "p2", "p99", "min_eur_m2", "max_eur_m2") == [(101, 5_200, 14_900, 5_000, 15_000)]
    found = [tuple(r) for r in distributions.price_histogram(even).orderBy("bin").select("bin", "bin_lo", "bin_hi", "n").collect()]
    # The last bin holds its right edge; prices outside the range are in none.
    assert len(found) == 35 and found[0][1] == 5_200 and found[0][3] == 3 and found[-1][3] == 3 and sum(r[3] for r in found) == 98
    assert math.isclose(found[-1][2], 14_900)
    equal = sales(spark, [("S", "75101", 100, 9_000), ("T", "75102", 100, 9_000)])
    assert rows(distributions.price_histogram(equal), "arr", "bin", "bin_lo", "bin_hi", "n") == [("75101", 1, 9_000, 9_000, 1), ("75102", 1, 9_000, 9_000, 1)]
    assert rows(distributions.box_stats(sold), "arr", "n", "p25", "median", "p75", "min_eur_m2", "max_eur_m2")[0] == ("75101", 8, 11_750, 13_500, 22_500, 10_000, 40_000)


def test_density_is_a_sum_of_bells(spark):
    two = sales(spark, [("S", "75101", 100, 10_000), ("T", "75101", 100, 12_000), ("alone", "75102", 100, 9_000), ("U", "75103", 9, 9_000), ("V", "75103", 9, 9_000)])
    found = rows(distributions.price_density(two, 3), "arr", "i", "g", "density")
    width = math.sqrt(2_000_000) * 2**-0.2
    bell = [math.exp(-((d / width) ** 2) / 2) / width / math.sqrt(2 * math.pi) for d in (0, 1_000, 2_000)]
    assert [r[:3] for r in found] == [("75101", 0, 10_000), ("75101", 1, 11_000), ("75101", 2, 12_000)]
    assert all(math.isclose(r[3], e, rel_tol=1e-12) for r, e in zip(found, [(bell[0] + bell[2]) / 2, bell[1], (bell[0] + bell[2]) / 2]))


def test_density_agrees_with_the_sum_over_all_sales(spark):
    prices = [9_000 + 37 * i % 5_003 + i / 7 for i in range(400)] + [39_000.0, 9_000.0]
    found = rows(distributions.price_density(spark.createDataFrame([("75101", x) for x in prices], "arr string, eur_per_m2 double")), "i", "g", "density")
    width = statistics.stdev(prices) * len(prices) ** -0.2
    assert len(found) == 100
    for _, g, density in found:
        direct = sum(math.exp(-(((g - x) / width) ** 2) / 2) for x in prices) / len(prices) / width / math.sqrt(2 * math.pi)
        assert math.isclose(density, direct, rel_tol=1e-9)


def test_overlay_holds_wide_sales_and_priced_listings(spark, sold):
    offers = listings(spark, [{"arr": "75101", "surface_m2": s, "price_eur": p, "title": "t"} for s, p in ((80.0, 1.0), (250.0, 2.0), (79.9, 3.0), (100.0, None))])
    found = rows(distributions.comps_overlay(sold.where("arr = '75101'"), offers), "kind", "ref", "surface", "label")
    assert found == [("listing", "0:0", 80, "t"), ("listing", "0:1", 250, "t"), *[("sale", i, s, None) for i, s in (("D", 80), ("E", 120), ("F", 200), ("G", 250))]]


def test_streets_fall_into_the_first_cluster_that_fits(spark):
    rules = spark.createDataFrame([("North", 1, "NORD"), ("South", 2, "SUD"), ("South", 2, "NORD-SUD"), ("South", 2, None), ("Empty", 3, "EST")], "cluster string, priority int, keyword string")
    sold = sales(spark, [("A", "75115", 100, 9_000, "rue du Nord"), ("B", "75115", 100, 11_000, "PLACE NORD-SUD"), ("C", "75115", 80, 10_000, "AVENUE DU SUD"),
                         ("D", "75115", 250, 7_000, None), ("E", "75115", 79, 99_000, "RUE SUD"), ("F", "75101", 100, 1_000, "RUE SUD")])
    assert rows(streets.sale_street_clusters(sold, rules), "id_mutation", "street_key", "cluster") == [
        ("A", "RUE DU NORD", "North"), ("B", "PLACE NORD-SUD", "North"), ("C", "AVENUE DU SUD", "South"), ("D", "", "Other"), ("E", "RUE SUD", "South"),
    ]
    # Equal medians follow their names; clusters without wide sales are absent.
    assert rows(streets.cluster_summary(sold, rules), "rank", "cluster", "n", "median_eur_m2", "p25", "median_surface", "median_price") == [
        (1, "North", 2, 10_000, 9_500, 100, 1_000_000), (2, "South", 1, 10_000, 10_000, 80, 800_000), (3, "Other", 1, 7_000, 7_000, 250, 1_750_000),
    ]
    assert rows(streets.street_keyword_comps(sold, rules), "keyword", "rank", "id_mutation") == [
        ("NORD", 1, "A"), ("NORD", 2, "B"), ("NORD-SUD", 1, "B"), ("SUD", 1, "C"), ("SUD", 2, "B"), ("SUD", 3, "E"),
    ]


def test_coverage_of_the_registry_folder(spark, districts):
    header = ",".join(reversed(REGISTRY_COLUMNS))
    files = spark.createDataFrame(
        [("75101", 2024, "a", 201, header), ("75102", 2024, "b", 200, header), ("75103", 2024, "c", 999, "<Error>"), ("75101", 2025, "d", 999, header.upper())],
        "arr string, year int, file_name string, size_bytes long, first_line string",
    )
    assert rows(registry.missing_partitions(files, districts, [2024, 2025]), "arr", "year", "reason") == [
        ("75101", 2025, "bad_header"), ("75102", 2024, "too_small"), ("75102", 2025, "absent"), ("75103", 2024, "bad_header"), ("75103", 2025, "absent"),
    ]
    offers = listings(spark, [{"arr": a} for a in ("75101", "75102", "75102", "75120", "7512", "x75103")])
    assert rows(registry.uncovered_districts(offers.where("length(arr) = 5"), files), "arr") == [("75102",), ("75120",)]
    assert rows(registry.extend_districts(districts, offers), "position", "arr", "in_config") == [
        (1, "75101", True), (2, "75102", True), (3, "75103", True), (4, "75120", False),
    ]
