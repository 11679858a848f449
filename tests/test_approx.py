"""The sketch-based benchmarks must place every quantile within 1% of the
group's size of its target rank, checked by brute force over the sales."""

import bisect
from collections import defaultdict

import pytest

from comparo.operators import market
from comparo.plans.market import scoring_sales

TOLERANCE = 0.01


def _rank_error(sorted_values, value, q):
    """Distance from q*n to the rank of ``value``, where the rank of a value
    is any position from the count of values below it to the count of values
    at or below it (the rank error of a quantile sketch)."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if hi == lo:
        return float("inf")
    target = q * n
    return 0.0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approx_quantiles_within_rank_tolerance(spark, data_dir, folder):
    sales = scoring_sales(spark, f"{data_dir}/{folder}").select("arr", "surface", "eur_per_m2").collect()
    by_arr, by_band = defaultdict(list), defaultdict(list)
    for r in sales:
        by_arr[r["arr"]].append(r["eur_per_m2"])
        s = r["surface"]
        band = "<80 m²" if s < 80 else ("80-250 m²" if s <= 250 else None)
        if band is not None:
            by_band[(r["arr"], band)].append(r["eur_per_m2"])
    for v in (*by_arr.values(), *by_band.values()):
        v.sort()

    sdf = spark.createDataFrame(sales)
    got = market.approx_district_benchmarks(sdf).collect()
    assert {r["arr"] for r in got} == set(by_arr)
    for r in got:
        vals = by_arr[r["arr"]]
        assert r["n"] == len(vals)
        for name, q in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
            assert _rank_error(vals, r[name], q) <= TOLERANCE * len(vals), (r["arr"], name)

    got = market.approx_band_benchmarks(sdf).collect()
    assert {(r["arr"], r["band"]) for r in got} == set(by_band)
    for r in got:
        vals = by_band[(r["arr"], r["band"])]
        assert r["n"] == len(vals)
        for name, q in (("p10", 0.1), ("p25", 0.25), ("median", 0.5), ("p75", 0.75), ("p90", 0.9)):
            assert _rank_error(vals, r[name], q) <= TOLERANCE * len(vals), (r["arr"], r["band"], name)
