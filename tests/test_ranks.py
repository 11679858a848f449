import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import pytest

from comparo.functions.ranks import exact_quantiles, prefix_sum, with_rank


def _frame(spark, n=3000, seed=7):
    rng = np.random.default_rng(seed)
    g = np.where(rng.random(n) < 0.5, "hot", rng.choice(["a", "b", "c"], n))
    x = np.round(rng.normal(10_000, 2_500, n), 0)
    x[:50] = 12_345.0  # a block of ties
    pdf = pd.DataFrame({"g": g, "x": x, "v": rng.random(n), "i": np.arange(n)})
    pdf.loc[0, "g"] = "solo"
    pdf.loc[5:9, "v"] = np.nan
    return pdf, spark.createDataFrame(pdf)


@pytest.mark.parametrize("partitions", [1, 13])
def test_exact_quantiles_match_linear_interpolation(spark, partitions):
    pdf, df = _frame(spark)
    specs = [("p02", "x", 0.02), ("p25", "x", 0.25), ("med", "x", 0.5), ("p99", "x", 0.99), ("vmed", "v", 0.5)]
    got = exact_quantiles(df.repartition(partitions), ["g"], specs).toPandas().set_index("g").sort_index()
    for name, c, q in specs:
        want = pdf.groupby("g")[c].quantile(q).sort_index()
        assert np.allclose(got[name].values, want.values, rtol=0, atol=1e-9), name


def test_global_quantiles_and_partition_independence(spark):
    pdf, df = _frame(spark)
    for parts in (1, 5):
        got = exact_quantiles(df.repartition(parts), [], [("m", "x", 0.5), ("p10", "x", 0.1)]).collect()[0]
        assert got["m"] == pdf["x"].quantile(0.5)
        assert abs(got["p10"] - pdf["x"].quantile(0.1)) < 1e-9


def test_a_group_that_is_mostly_one_value(spark):
    values = [7.0] * 900 + [1.0, 2.0, 9.0, None]
    df = spark.createDataFrame([("g", v) for v in values] + [("empty", None)], "g string, x double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], [("low", "x", 0.0015), ("med", "x", 0.5), ("top", "x", 1.0)], with_count=True).collect()}
    want = np.quantile([v for v in values if v is not None], [0.0015, 0.5, 1.0])
    assert np.allclose([got["g"].low, got["g"].med, got["g"].top], want) and got["g"].n == 904
    assert got["empty"].med is None and got["empty"].n == 1


@pytest.mark.parametrize("kind", ["spread", "ties", "two values", "skewed"])
def test_quantiles_of_large_groups(spark, kind):
    """Groups that need brackets: far more values than the sketch keeps."""
    rng = np.random.default_rng(3)
    n = 60_000
    x = {"spread": rng.normal(0, 1, n), "ties": rng.integers(0, 40, n) * 1.0, "two values": np.where(rng.random(n) < 0.25, 1.0, 2.0), "skewed": rng.pareto(0.5, n)}[kind]
    df = spark.createDataFrame(pd.DataFrame({"g": np.arange(n) % 7 // 6, "x": x})).repartition(9)
    specs = [(f"q{i}", "x", q) for i, q in enumerate([0.0, 0.001, 0.02, 0.25, 0.5, 0.501, 0.75, 0.99, 1.0])]
    for r in exact_quantiles(df, ["g"], specs, with_count=True).collect():
        own = x[np.arange(n) % 7 // 6 == r.g]
        assert np.allclose(r[1 + 1 :], np.quantile(own, [q for *_, q in specs]), rtol=1e-12) and r.n == len(own)


def test_quantiles_sort_few_values_and_stage_none(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("nothing is staged")

    monkeypatch.setattr("comparo.functions.ranks.stage", refuse)
    df = spark.range(1_000_000).select((F.hash("id") % 1_000_000 / 7).alias("x"))
    assert exact_quantiles(df, [], [("m", "x", 0.5)]).count() == 1


def test_quantiles_without_rows(spark):
    df = spark.createDataFrame([], "g string, x double")
    assert exact_quantiles(df, ["g"], [("m", "x", 0.5)]).count() == 0
    assert exact_quantiles(df, [], [("m", "x", 0.5)], with_count=True).first().asDict() == {"n": 0, "m": None}


def test_rank_within_groups(spark):
    pdf, df = _frame(spark)
    got = with_rank(df, ["g"], ["x", "i"]).toPandas().sort_values(["g", "x", "i"])
    want = got.groupby("g").cumcount() + 1
    assert (got["rank"].values == want.values).all()


def test_prefix_sum(spark):
    df = spark.range(0, 500, 1, 4).withColumn("v", F.col("id") % 7)
    got = prefix_sum(df, ["id"], "v", "before", partitions=5).toPandas().sort_values("id")
    assert (got["before"].values == (got["v"].cumsum() - got["v"]).values).all()
