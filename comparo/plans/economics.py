"""Costing jobs over the property table and the scenario table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comparo.operators import economics
from comparo.operators.scoring import attach_benchmarks, scored_listings
from comparo.operators.trends import yearly_growth
from comparo.plans.market import analysis_sales, scoring_sales
from comparo.sources.tables import read_listing_store, read_table


def _inputs(spark: SparkSession, root: str):
    sc = economics.load_scenarios(read_table(spark, root, "scenario_values"))
    return read_table(spark, root, "property_specs"), sc


def price_scenarios(spark: SparkSession, root: str) -> DataFrame:
    props, sc = _inputs(spark, root)
    return economics.price_scenarios(props, sc).select("id", "price_ordinal", "target", "surface", "price")


def acquisition_costs(spark: SparkSession, root: str) -> DataFrame:
    props, sc = _inputs(spark, root)
    return economics.acquisition_costs(economics.priced(props, sc), sc)


def carrying_costs(spark: SparkSession, root: str) -> DataFrame:
    props, sc = _inputs(spark, root)
    return economics.carrying_costs(economics.priced(props, sc), sc)


def rental_yields(spark: SparkSession, root: str) -> DataFrame:
    props, sc = _inputs(spark, root)
    return economics.rental_yields(economics.priced(props, sc), sc)


def exit_returns(spark: SparkSession, root: str) -> DataFrame:
    props, sc = _inputs(spark, root)
    return economics.exit_returns(economics.priced(props, sc), sc)


def break_even_growth(spark: SparkSession, root: str) -> DataFrame:
    props, sc = _inputs(spark, root)
    return economics.break_even_growth(economics.priced(props, sc), sc)


def buy_vs_rent(spark: SparkSession, root: str) -> DataFrame:
    props, sc = _inputs(spark, root)
    return economics.buy_vs_rent(economics.priced(props, sc), sc)


def listing_carrying_costs(spark: SparkSession, root: str) -> DataFrame:
    sc = economics.load_scenarios(read_table(spark, root, "scenario_values"))
    return economics.listing_carrying_costs(read_listing_store(spark, root), sc)


def listing_owning_case(spark: SparkSession, root: str) -> DataFrame:
    sc = economics.load_scenarios(read_table(spark, root, "scenario_values"))
    return economics.listing_owning_case(read_listing_store(spark, root), yearly_growth(analysis_sales(spark, root)), sc)


def listing_yield_screen(spark: SparkSession, root: str) -> DataFrame:
    sc = economics.load_scenarios(read_table(spark, root, "scenario_values"))
    scored = scored_listings(read_listing_store(spark, root), scoring_sales(spark, root))
    return economics.listing_yield_screen(scored, sc)


def renovation_headroom(spark: SparkSession, root: str) -> DataFrame:
    sc = economics.load_scenarios(read_table(spark, root, "scenario_values"))
    return economics.renovation_headroom(attach_benchmarks(read_listing_store(spark, root), scoring_sales(spark, root)), sc)
