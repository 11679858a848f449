"""What changes around listings: asking prices, verdicts and repeated adverts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comparo.functions.exprs import year_from_file
from comparo.operators import ingest
from comparo.operators.enrich import search_window_columns
from comparo.operators.scoring import SCORE_COLUMNS, scored_listings

#: Ratio between the edges of a price or surface step in the repost search.
_STEP = 1.05
#: What a new valuation of the whole store reports of each row.
RESCORED_COLUMNS = [c for c in SCORE_COLUMNS if c not in ("batch_id", "pos", "id", "dvf_arr_n", "dvf_band_p25", "dvf_band_p75")]


def listing_price_changes(candidate_files: DataFrame, store: DataFrame) -> DataFrame:
    """Every uploaded listing whose asking price differs from the one last seen
    for its id: in the store first, then in upload order."""
    stored = store.where("price_eur IS NOT NULL AND price_eur != 0").select(
        "id", F.lit(0).alias("_turn"), F.col("batch_id").cast("long").alias("batch_id"), F.lit("").alias("file_name"),
        F.col("pos").cast("int").alias("pos"), F.col("price_eur").alias("new_price"),
    )
    elements = ingest.with_validation(ingest.candidate_elements(candidate_files)).where("reject_reason IS NULL")
    uploaded = elements.select(
        "id", F.lit(1).alias("_turn"), "batch_id", "file_name", "pos", F.try_variant_get("elem", "$.price_eur", "double").alias("new_price")
    )
    in_turn = Window.partitionBy("id").orderBy("_turn", "batch_id", "file_name", "pos")
    seen = stored.unionByName(uploaded).withColumn("old_price", F.lag("new_price").over(in_turn))
    changed = seen.where("_turn = 1 AND old_price != new_price")
    return changed.select(
        "file_name", "pos", "batch_id", "id", F.row_number().over(in_turn).alias("change_no"), "old_price", "new_price",
        ((F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100).alias("change_pct"),
    )


def _step(value: Column | str) -> Column:
    """Number of the step a value lies in; it never falls as the value grows."""
    return F.floor(F.log(F.greatest(F.col(value).cast("double"), F.lit(1.0))) / F.log(F.lit(_STEP)))


def reposted_listings(listings: DataFrame) -> DataFrame:
    """Listings whose search window holds listings of another source in their
    district: how many, and the lowest price asked there.

    Windows span few steps of price and surface, so the search is an equal join
    on district and steps. Listings that agree in all of these are searched for
    once."""
    bounds = search_window_columns()
    windows = listings.select("batch_id", "pos", "id", "arr", "source", *[bounds[b].alias(b) for b in ("price_min", "price_max", "surface_min", "surface_max")])
    windows = windows.where("price_min IS NOT NULL")
    same = ["arr", "source", "price_min", "price_max", "surface_min", "surface_max"]
    sought = (
        windows.select(*same).distinct()
        .where("price_min <= price_max AND surface_min <= surface_max")
        .withColumn("_price", F.explode(F.sequence(_step("price_min"), _step("price_max"))))
        .withColumn("_surface", F.explode(F.sequence(_step("surface_min"), _step("surface_max"))))
    )
    offers = listings.groupBy("arr", "id", F.col("source").alias("_source"), "price_eur", "surface_m2").agg(F.lit(1).alias("_one"))
    # Only ids with several offers in a district can match a window twice. All others
    # are merely counted, so a task holds its windows and not their matches.
    several = F.count(F.lit(1)).over(Window.partitionBy("arr", "id")) > 1
    offers = offers.withColumn("_several", several).withColumn("_price", _step("price_eur")).withColumn("_surface", _step("surface_m2"))
    matches = sought.join(offers, ["arr", "_price", "_surface"]).where(
        "source != _source AND price_eur BETWEEN price_min AND price_max AND surface_m2 BETWEEN surface_min AND surface_max"
    )
    n_matches = F.countDistinct(F.when(F.col("_several"), F.col("id"))) + F.count(F.when(~F.col("_several"), F.col("id")))
    found = matches.groupBy(*same).agg(n_matches.alias("n_matches"), F.min("price_eur").alias("lowest_price"))
    return windows.join(found, same).select("batch_id", "pos", "id", "n_matches", "lowest_price")


def verdict_changes(listings: DataFrame, lots: DataFrame, clean) -> DataFrame:
    """Listings that get another verdict once the newest year of registry files
    is in. ``clean`` turns lots into sales."""
    year = year_from_file("source_file")
    newest = lots.agg(F.max(year)).first()[0]
    kept = [F.col(c) for c in ("batch_id", "pos", "id", "arr", "price_eur", "surface_m2", "needs_data")]

    def valued(rows: DataFrame, sales: DataFrame, when: str, carried: list[str]) -> DataFrame:
        return scored_listings(rows, sales).select(
            *kept, *carried, F.col("verdict").alias(f"verdict_{when}"), F.col("_band_median").alias(f"median_{when}"),
            F.coalesce("_band_n", F.lit(0)).cast("long").alias(f"n_{when}"),
        )

    before = valued(listings, clean(lots.where(year < F.lit(newest))), "before", [])
    both = valued(before, clean(lots), "after", ["verdict_before", "median_before", "n_before"])
    changed = both.where(~F.col("verdict_before").eqNullSafe(F.col("verdict_after")))
    return changed.select("batch_id", "pos", "id", *[f"{c}_{w}" for c in ("verdict", "median", "n") for w in ("before", "after")])


def ingest_and_rescore(candidate_files: DataFrame, store: DataFrame, sales: DataFrame) -> DataFrame:
    """The store with all accepted uploads, every row valued anew."""
    inputs = {"id": "string", "arr": "string", "price_eur": "double", "surface_m2": "double", "needs_data": "boolean"}
    stored = store.select(F.lit("stored").alias("origin"), F.lit("").alias("file_name"), F.col("batch_id").cast("long").alias("batch_id"), F.col("pos").cast("int").alias("pos"), *inputs)
    labelled = ingest.label_candidates(ingest.with_validation(ingest.candidate_elements(candidate_files)), store)
    added = labelled.where("status = 'new'").select(
        F.lit("added").alias("origin"), "file_name", "batch_id", "pos", *[ingest.typed_member(F.col("elem"), n, t).alias(n) for n, t in inputs.items()]
    )
    return scored_listings(stored.unionByName(added), sales).select("origin", "file_name", "batch_id", "pos", "id", "arr", *RESCORED_COLUMNS)
