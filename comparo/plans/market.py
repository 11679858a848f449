"""Market-analysis jobs over registry lots: clean sales, summaries,
district comparisons, benchmarks, distributions and street comparables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comparo.config import ANALYSIS, SCORING
from comparo.functions.staging import new_path
from comparo.operators import cleaning, distributions, market, streets, trends, valuation
from comparo.sources.tables import read_lots, read_table


def analysis_sales(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_sales(read_lots(spark, root), ANALYSIS)


def scoring_sales(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_sales(read_lots(spark, root), SCORING)


def clean_sales_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Clean resale-apartment sales at 5,000-30,000 EUR/m2."""
    return analysis_sales(spark, root)


def clean_sales_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Clean resale-apartment sales at 5,000-40,000 EUR/m2."""
    return scoring_sales(spark, root)


def sale_cleaning_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaning_quarantine(read_lots(spark, root), ANALYSIS)


def cleaning_counts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaning_counts(read_lots(spark, root))


def sales_by_date(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.sales_by_date(analysis_sales(spark, root))


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    return market.market_summary(analysis_sales(spark, root))


def bucket_summary(spark: SparkSession, root: str) -> DataFrame:
    return market.bucket_summary(analysis_sales(spark, root), read_table(spark, root, "districts"))


def district_comparison(spark: SparkSession, root: str) -> DataFrame:
    return market.district_comparison(analysis_sales(spark, root), read_table(spark, root, "districts"))


def subject_band_comparison(spark: SparkSession, root: str) -> DataFrame:
    return market.subject_band_comparison(analysis_sales(spark, root), read_table(spark, root, "districts"))


def wide_band_comparison(spark: SparkSession, root: str) -> DataFrame:
    return market.wide_band_comparison(analysis_sales(spark, root), read_table(spark, root, "districts"))


def bucket_median_matrix(spark: SparkSession, root: str) -> DataFrame:
    return market.bucket_median_matrix(analysis_sales(spark, root), read_table(spark, root, "districts"))


def bucket_count_matrix(spark: SparkSession, root: str) -> DataFrame:
    return market.bucket_count_matrix(analysis_sales(spark, root), read_table(spark, root, "districts"))


def district_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return market.district_benchmarks(scoring_sales(spark, root))


def band_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return market.band_benchmarks(scoring_sales(spark, root))


def approx_district_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return market.approx_district_benchmarks(scoring_sales(spark, root))


def approx_band_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return market.approx_band_benchmarks(scoring_sales(spark, root))


def district_gradient(spark: SparkSession, root: str) -> DataFrame:
    return market.district_gradient(scoring_sales(spark, root))


def subject_gap(spark: SparkSession, root: str) -> DataFrame:
    band = market.subject_band_comparison(analysis_sales(spark, root), read_table(spark, root, "districts"))
    return market.subject_gap(read_table(spark, root, "property_specs"), band)


def pooled_range(spark: SparkSession, root: str) -> DataFrame:
    return distributions.pooled_range(scoring_sales(spark, root))


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return distributions.price_histogram(scoring_sales(spark, root))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return distributions.box_stats(scoring_sales(spark, root))


def price_density(spark: SparkSession, root: str) -> DataFrame:
    return distributions.price_density(scoring_sales(spark, root))


def comps_overlay(spark: SparkSession, root: str) -> DataFrame:
    return distributions.comps_overlay(scoring_sales(spark, root), read_table(spark, root, "listing_store"))


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    return streets.cluster_summary(analysis_sales(spark, root), read_table(spark, root, "street_clusters"))


def sale_street_clusters(spark: SparkSession, root: str) -> DataFrame:
    return streets.sale_street_clusters(analysis_sales(spark, root), read_table(spark, root, "street_clusters"))


def street_keyword_comps(spark: SparkSession, root: str) -> DataFrame:
    return streets.street_keyword_comps(analysis_sales(spark, root), read_table(spark, root, "street_clusters"))


def quarterly_price_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.quarterly_price_trend(analysis_sales(spark, root))


def resold_apartments(spark: SparkSession, root: str) -> DataFrame:
    return trends.resold_apartments(analysis_sales(spark, root))


def building_price_spread(spark: SparkSession, root: str) -> DataFrame:
    return trends.building_price_spread(analysis_sales(spark, root))


def sale_price_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predict the latest year's prices from earlier sales. The fitted model is
    saved to ``model_path``, or else to a new path in the shared folder."""
    return valuation.predict_latest_year(analysis_sales(spark, root), model_path or new_path(spark, "price-model"))


def street_pattern_sales(spark: SparkSession, root: str) -> DataFrame:
    return streets.street_pattern_sales(analysis_sales(spark, root))
