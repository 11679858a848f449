"""How prices move over time and within one building."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comparo.functions.ranks import exact_quantiles


def _change_pct(new: str | Column, old: str | Column) -> Column:
    return (F.col(new) / F.col(old) - 1) * 100


def quarterly_price_trend(sales: DataFrame) -> DataFrame:
    """Median unit price per district and quarter, with its change over the
    same quarter a year before. Undated sales don't count, and a quarter
    without sales has no row."""
    dated = sales.where("date_mutation IS NOT NULL").withColumn("quarter", F.trunc("date_mutation", "quarter"))
    medians = exact_quantiles(dated, ["arr", "quarter"], [("median", "eur_per_m2", 0.5)], with_count=True)
    year_before = medians.select("arr", F.add_months("quarter", 12).alias("quarter"), F.col("median").alias("_before"))
    return medians.join(year_before, ["arr", "quarter"], "left").select(
        "arr", "quarter", F.col("n").cast("long").alias("n"), "median", _change_pct("median", "_before").alias("year_change_pct")
    )


def _with_building(sales: DataFrame) -> DataFrame:
    street = F.regexp_replace(F.upper("adresse"), r"^\s+|\s+$", "")
    return sales.withColumn("street", street).where("street != '' AND numero IS NOT NULL")


def building_price_spread(sales: DataFrame) -> DataFrame:
    """Lowest and highest unit price of every building with two sales or more.
    A building is a street, whatever its case and outer white space, and a
    house number in one district."""
    buildings = _with_building(sales).groupBy("arr", "street", "numero").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("eur_per_m2").alias("low"),
        F.max("eur_per_m2").alias("high"),
        F.min("date_mutation").alias("first_date"),
        F.max("date_mutation").alias("last_date"),
    )
    return buildings.where("n >= 2").select(
        "arr", "street", "numero", "n", "low", "high", _change_pct("high", "low").alias("spread_pct"), "first_date", "last_date"
    )


def yearly_growth(sales: DataFrame) -> DataFrame:
    """``(arr, delivered_pct)``: yearly growth of a district's median unit price
    from the first year with sales to the last; null with a single year."""
    dated = sales.where("date_mutation IS NOT NULL").withColumn("year", F.year("date_mutation"))
    medians = exact_quantiles(dated, ["arr", "year"], [("median", "eur_per_m2", 0.5)])
    ends = medians.groupBy("arr").agg(
        F.min_by("median", "year").alias("first"),
        F.max_by("median", "year").alias("last"),
        (F.max("year") - F.min("year")).alias("years"),
    )
    growth = (F.pow(F.col("last") / F.col("first"), 1 / F.col("years")) - 1) * 100
    return ends.select("arr", F.when(F.col("years") > 0, growth).alias("delivered_pct"))


def resold_apartments(sales: DataFrame) -> DataFrame:
    """Price growth between two sales of one apartment: a building and a size in
    whole square metres. Each sale is held against the latest one on an earlier
    date (of several that day, the one with the greatest id). Growth per year
    needs at least a year in between.

    Days, not sales, are put in order, so an address that stands for very many
    sales stays as small as the calendar."""
    size = F.bround(F.round("surface", 2), 0).cast("long")
    placed = _with_building(sales.where("date_mutation IS NOT NULL")).withColumn("size", size)
    placed = placed.withColumn("_apartment", F.struct("arr", "street", "numero", "size"))
    days = placed.groupBy("_apartment", "date_mutation").agg(F.max(F.struct("id_mutation", "valeur_fonciere")).alias("_last"))
    earlier = Window.partitionBy("_apartment").orderBy("date_mutation")
    before = days.select("_apartment", "date_mutation", F.lag("_last").over(earlier).alias("_before"), F.lag("date_mutation").over(earlier).alias("_date"))
    paired = placed.join(before.where("_date IS NOT NULL"), ["_apartment", "date_mutation"])
    paired = paired.withColumn("days", F.datediff("date_mutation", "_date").cast("long")).withColumn("_r", F.col("valeur_fonciere") / F.col("_before.valeur_fonciere"))
    return paired.select(
        "arr", "id_mutation", "street", "numero", "size", F.col("_before.id_mutation").alias("previous_id"), "days",
        ((F.col("_r") - 1) * 100).alias("change_pct"),
        F.when(F.col("days") >= 365, (F.pow("_r", 365 / F.col("days")) - 1) * 100).alias("yearly_pct"),
    )
