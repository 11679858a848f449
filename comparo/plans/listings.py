"""Listing jobs: scoring against sales benchmarks, flags, links and the
export manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comparo.operators import comparables, enrich, scoring, streets, watch
from comparo.operators.cleaning import clean_sales
from comparo.config import ANALYSIS, SCORING
from comparo.functions.ranks import prefix_sum
from comparo.plans.market import scoring_sales
from comparo.sources.tables import read_listing_store, read_lots, read_table


def score_listings(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_listings(read_listing_store(spark, root), scoring_sales(spark, root))


def listing_verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    return scoring.listing_verdict_counts(read_listing_store(spark, root), scoring_sales(spark, root))


def needs_data_listings(spark: SparkSession, root: str) -> DataFrame:
    return scoring.needs_data_listings(read_listing_store(spark, root), scoring_sales(spark, root))


def dated_premium_flags(spark: SparkSession, root: str) -> DataFrame:
    return scoring.dated_premium_flags(read_listing_store(spark, root), scoring_sales(spark, root))


def listing_concerns(spark: SparkSession, root: str) -> DataFrame:
    return scoring.listing_concerns(read_listing_store(spark, root), scoring_sales(spark, root))


def listing_strengths(spark: SparkSession, root: str) -> DataFrame:
    return scoring.listing_strengths(read_listing_store(spark, root))


def classify_links(spark: SparkSession, root: str) -> DataFrame:
    return enrich.classify_links(read_listing_store(spark, root))


def renovation_tags(spark: SparkSession, root: str) -> DataFrame:
    return enrich.listing_renovation_tags(read_listing_store(spark, root))


def resolved_links(spark: SparkSession, root: str) -> DataFrame:
    return enrich.resolved_links(read_listing_store(spark, root))


def search_windows(spark: SparkSession, root: str) -> DataFrame:
    return enrich.search_windows(read_listing_store(spark, root))


def district_names(spark: SparkSession, root: str) -> DataFrame:
    return enrich.district_names(read_table(spark, root, "districts"))


def export_scored_manifest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return scoring.scored_manifest(read_listing_store(spark, root), scoring_sales(spark, root), as_of)


def scored_listing_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every listing as exported: its fields, resolved link, tags and scores."""
    return scoring.export_columns(scoring.scored_listings(read_listing_store(spark, root), scoring_sales(spark, root)))


def listing_analysis_text(spark: SparkSession, root: str) -> DataFrame:
    return scoring.listing_analysis_text(read_listing_store(spark, root), scoring_sales(spark, root))


def listing_selection(spark: SparkSession, root: str) -> DataFrame:
    return scoring.listing_selection(read_listing_store(spark, root), scoring_sales(spark, root))


def reposted_listings(spark: SparkSession, root: str) -> DataFrame:
    return watch.reposted_listings(read_listing_store(spark, root))


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return watch.listing_price_changes(read_table(spark, root, "candidate_files"), read_listing_store(spark, root))


def listing_comparables(spark: SparkSession, root: str) -> DataFrame:
    """The five sales closest in surface to each listing."""
    return comparables.listing_comparables(read_listing_store(spark, root), scoring_sales(spark, root))


def listing_street_sales(spark: SparkSession, root: str) -> DataFrame:
    return streets.listing_street_sales(read_listing_store(spark, root), clean_sales(read_lots(spark, root), ANALYSIS))


def verdict_changes(spark: SparkSession, root: str) -> DataFrame:
    return watch.verdict_changes(read_listing_store(spark, root), read_lots(spark, root), lambda lots: clean_sales(lots, SCORING))


def price_position(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """For each listing, the percent of its district's sales strictly below
    and strictly above its asking unit price.

    Sales are counted per price, with asks as prices of no sale. A running sum
    over these counts gives the sales below each ask, so no ask meets single
    sales, and sales are read once."""
    lst = listings.select("batch_id", "pos", "id", "arr", scoring.ask_per_m2().alias("ask"))
    asks = lst.where("ask IS NOT NULL").select("arr", F.col("ask").alias("x"), F.lit(0).alias("sold"))
    prices = sales.select("arr", F.col("eur_per_m2").alias("x"), F.lit(1).alias("sold")).unionByName(asks)
    summed = prefix_sum(prices.groupBy("arr", "x").agg(F.sum("sold").alias("sold")), ["arr", "x"], "sold", "before")
    # One row per district: its sales, and those of all districts before it.
    districts = summed.groupBy("arr").agg(F.sum("sold").alias("n"), F.min("before").alias("_start"))
    placed = lst.join(districts, "arr", "left").join(summed.withColumnRenamed("x", "ask"), ["arr", "ask"], "left")
    below = F.col("before") - F.col("_start")
    return placed.select(
        "batch_id",
        "pos",
        "id",
        "ask",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when(F.col("n") > 0, below * 100.0 / F.col("n")).alias("pct_below"),
        F.when(F.col("n") > 0, (F.col("n") - below - F.col("sold")) * 100.0 / F.col("n")).alias("pct_above"),
    )


def listing_price_position(spark: SparkSession, root: str) -> DataFrame:
    sales = clean_sales(read_lots(spark, root), ANALYSIS)
    return price_position(sales, read_listing_store(spark, root))
