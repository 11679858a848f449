"""The recorded sales that resemble a listing most in surface."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comparo.functions.ranks import with_rank
from comparo.functions.staging import stage
from comparo.operators.scoring import ask_per_m2

#: Sales shown per listing.
COMPARABLES = 5
_SALE = ("id_mutation", "date_mutation", "numero", "adresse", "surface", "eur_per_m2")
_BEST_FIRST = (F.desc_nulls_last, "date_mutation"), (F.asc, "id_mutation")


def _order(*first: str) -> list[Column]:
    return [*map(F.col, first), *[way(c) for way, c in _BEST_FIRST]]


def _cents(surface: str) -> Column:
    return F.floor(F.col(surface) * 100)


def listing_comparables(listings: DataFrame, sales: DataFrame, n: int = COMPARABLES) -> DataFrame:
    """For each listing with a surface, the ``n`` sales of its district that
    are closest to it in surface (gap rounded to two decimals), later sales
    first among equals, then by id.

    Sales of one surface are equally far from a listing, so only the best ``n``
    of each surface can be shown. These surfaces are numbered per district in
    steps of 0.01 m2. A listing's sales lie within ``n + 2`` numbers of its own
    place, which an equi-join looks up: no listing meets all sales of its
    district.
    """
    # A hot district is spread over its surfaces; a hot surface is cut down by task first.
    by_task = Window.partitionBy("_task", "arr", "surface").orderBy(*_order())
    by_surface = Window.partitionBy("arr", "surface").orderBy(*_order())
    best = sales.select("arr", *_SALE).where("arr IS NOT NULL AND surface IS NOT NULL").withColumn("_task", F.spark_partition_id() % 64)
    best = best.withColumn("_r", F.row_number().over(by_task)).where(F.col("_r") <= n)
    best = best.withColumn("_r", F.row_number().over(by_surface)).where(F.col("_r") <= n).drop("_r", "_task")
    best = stage(best.withColumn("_cents", _cents("surface")), "best-sales")

    wanted = listings.where("arr IS NOT NULL AND surface_m2 IS NOT NULL").select("arr", "surface_m2").distinct()
    wanted = wanted.withColumn("_cents", _cents("surface_m2"))
    steps = with_rank(best.select("arr", "_cents").distinct(), ["arr"], ["_cents"], name="_step")
    # A listing's place is the number of steps below it: its rank among steps and places, less the places up to it.
    places = wanted.select("arr", "_cents").distinct()
    mixed = best.select("arr", "_cents", F.lit(1).alias("_kind")).distinct().unionByName(places.withColumn("_kind", F.lit(0)))
    among_all = with_rank(mixed, ["arr"], ["_cents", "_kind"], name="_all").where("_kind = 0").drop("_kind")
    among_places = with_rank(places, ["arr"], ["_cents"], name="_own")
    near = among_all.join(among_places, ["arr", "_cents"]).select(
        "arr", F.col("_cents").alias("_place"), F.explode(F.sequence(F.col("_all") - F.col("_own") - n - 1, F.col("_all") - F.col("_own") + n + 3)).alias("_step")
    )
    near = near.join(steps, ["arr", "_step"]).join(best, ["arr", "_cents"]).drop("_step", "_cents")
    paired = wanted.withColumnRenamed("_cents", "_place").join(near, ["arr", "_place"]).drop("_place")
    paired = paired.withColumn("surface_gap", F.round(F.abs(F.col("surface") - F.col("surface_m2")), 2))
    closest = Window.partitionBy("arr", "surface_m2").orderBy(*_order("surface_gap"))
    shown = paired.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= n)
    return (
        listings.select("batch_id", "pos", "arr", "surface_m2", ask_per_m2().alias("_ask"))
        .join(shown, ["arr", "surface_m2"])
        .select(
            F.col("batch_id").cast("long").alias("batch_id"), F.col("pos").cast("int").alias("pos"), "rank",
            "id_mutation", "date_mutation", "numero", "adresse", "surface", "surface_gap", "eur_per_m2",
            ((F.col("_ask") / F.col("eur_per_m2") - 1) * 100).alias("ask_gap_pct"),
        )
    )
