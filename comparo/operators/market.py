"""Unit-price benchmarks and distributions by district, size bucket and band.

All quantiles are exact with linear interpolation, computed by the
distributed primitive in :mod:`comparo.functions.ranks`, so a district that
holds a large share of all sales is spread over many tasks. Counts, means and
extremes are ordinary partial aggregates. Dimension tables (districts,
buckets) are a few rows of configuration and are joined last, to complete
the grid with empty cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comparo.config import (
    BAND_SPLIT_M2,
    SMALL_BAND,
    SUBJECT_BAND,
    SUBJECT_EUR_M2,
    SURFACE_BUCKETS,
    WIDE_BAND,
    WIDE_BAND_MAX_M2,
    WIDE_COMPS_BAND,
)
from comparo.functions.ranks import exact_quantiles


def surface_bucket(surface: str | Column = "surface") -> Column:
    """Left-closed bucket label: ``<50``, ``50-80``, ``80-120``, ``120-200``, ``200+``."""
    s = F.col(surface) if isinstance(surface, str) else surface
    expr = None
    for label, lo, hi in SURFACE_BUCKETS:
        cond = s >= lo if hi is None else (s >= lo) & (s < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bucket_dimension(spark) -> DataFrame:
    rows = [(label, i) for i, (label, _, _) in enumerate(SURFACE_BUCKETS)]
    return spark.createDataFrame(rows, "surface_bucket string, bucket_order int")


def sale_band(surface: str | Column = "surface") -> Column:
    """A sale's comparables band: under 80, 80 to 250 inclusive, else none."""
    s = F.col(surface) if isinstance(surface, str) else surface
    return F.when(s < BAND_SPLIT_M2, F.lit(SMALL_BAND)).when(
        (s >= BAND_SPLIT_M2) & (s <= WIDE_BAND_MAX_M2), F.lit(WIDE_BAND)
    )


def listing_band(surface: str | Column = "surface_m2") -> Column:
    """A listing's band: under 80, or the wide band for anything larger."""
    s = F.col(surface) if isinstance(surface, str) else surface
    return F.when(s < BAND_SPLIT_M2, F.lit(SMALL_BAND)).when(s >= BAND_SPLIT_M2, F.lit(WIDE_BAND))


def filter_surface_band(sales: DataFrame, lo: float, hi: float, closed: str = "left") -> DataFrame:
    """Keep sales whose surface is in the band; ``closed`` is ``left`` for
    [lo, hi) or ``both`` for [lo, hi]."""
    s = F.col("surface")
    cond = (s >= lo) & ((s < hi) if closed == "left" else (s <= hi))
    return sales.where(cond)


def unit_price_stats(
    sales: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[tuple[str, str, float]],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Count, extra aggregates and exact quantiles per group of sales."""
    keys = list(keys)
    base = sales
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    if not quantiles:
        agg = [F.count(F.lit(1)).alias("n"), *extra]
        return base.groupBy(*keys).agg(*agg) if keys else base.agg(*agg)
    return exact_quantiles(base, keys, quantiles, extra=extra, with_count=True)


_DISTRICT_QUANTILES = (
    ("median", "eur_per_m2", 0.5),
    ("p10", "eur_per_m2", 0.10),
    ("p25", "eur_per_m2", 0.25),
    ("p75", "eur_per_m2", 0.75),
    ("p90", "eur_per_m2", 0.90),
)


def market_summary(sales: DataFrame, by: Sequence[str] = ("arr",)) -> DataFrame:
    """Nine metrics per group as long ``(metric, value)`` rows."""
    specs = [
        ("median_eur_per_m2", "eur_per_m2", 0.5),
        ("p25", "eur_per_m2", 0.25),
        ("p75", "eur_per_m2", 0.75),
        ("p10", "eur_per_m2", 0.10),
        ("p90", "eur_per_m2", 0.90),
        ("median_price", "valeur_fonciere", 0.5),
        ("median_surface", "surface", 0.5),
    ]
    wide = unit_price_stats(sales, by, specs, [F.avg("eur_per_m2").alias("mean_eur_per_m2")])
    metrics = [
        "n_sales",
        "median_eur_per_m2",
        "mean_eur_per_m2",
        "p25",
        "p75",
        "p10",
        "p90",
        "median_price",
        "median_surface",
    ]
    wide = wide.withColumn("n_sales", F.col("n"))
    wide = wide.select(*by, *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(list(by), metrics, "metric", "value")


def bucket_summary(sales: DataFrame, districts: DataFrame) -> DataFrame:
    """Per configured district and surface bucket, all five buckets present;
    an empty bucket has null count and statistics."""
    codes = districts.select("arr").distinct()
    scoped = sales.join(F.broadcast(codes), "arr", "left_semi").withColumn("surface_bucket", surface_bucket())
    specs = [
        ("median", "eur_per_m2", 0.5),
        ("p25", "eur_per_m2", 0.25),
        ("p75", "eur_per_m2", 0.75),
        ("median_price", "valeur_fonciere", 0.5),
        ("median_surface", "surface", 0.5),
    ]
    stats = unit_price_stats(scoped, ["arr", "surface_bucket"], specs, [F.avg("eur_per_m2").alias("mean")])
    labels = F.array(*[F.lit(label) for label, _, _ in SURFACE_BUCKETS])
    grid = codes.select("arr", F.explode(labels).alias("surface_bucket"))
    out = grid.join(stats, ["arr", "surface_bucket"], "left")
    return out.select(
        "arr", "surface_bucket", "n", "median", "mean", "p25", "p75", "median_price", "median_surface"
    )


def district_comparison(
    sales: DataFrame,
    districts: DataFrame,
    subject_eur_m2: float | None = SUBJECT_EUR_M2,
) -> DataFrame:
    """One row per configured district, even without sales: count, mean and
    quantiles of unit price, and optionally the percent of sales strictly
    above a subject unit price."""
    extra = [F.avg("eur_per_m2").alias("mean")]
    if subject_eur_m2 is not None:
        extra.append(
            (F.avg((F.col("eur_per_m2") > F.lit(float(subject_eur_m2))).cast("double")) * 100).alias(
                "pct_above_subject"
            )
        )
    codes = districts.select("arr").distinct()
    scoped = sales.join(F.broadcast(codes), "arr", "left_semi")
    stats = unit_price_stats(scoped, ["arr"], _DISTRICT_QUANTILES, extra)
    out = districts.select("arr", "label").join(stats, "arr", "left")
    cols = [
        "arr",
        "label",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "median",
        "mean",
        "p10",
        "p25",
        "p75",
        "p90",
    ]
    if subject_eur_m2 is not None:
        cols.append("pct_above_subject")
    return out.select(*cols)


def subject_band_comparison(sales: DataFrame, districts: DataFrame, band=SUBJECT_BAND) -> DataFrame:
    """District comparison over sales of 120 to under 200 m2."""
    return district_comparison(filter_surface_band(sales, band[0], band[1], "left"), districts, None)


def wide_band_comparison(sales: DataFrame, districts: DataFrame, band=WIDE_COMPS_BAND) -> DataFrame:
    """District comparison over sales of 80 to 250 m2 inclusive."""
    return district_comparison(filter_surface_band(sales, band[0], band[1], "both"), districts, None)


def _district_codes(districts: DataFrame) -> list[str]:
    # The configured districts are a few rows of configuration; they name the
    # matrix columns, so they are needed when the plan is built.
    return sorted(r["arr"] for r in districts.select("arr").distinct().collect())


def bucket_median_matrix(sales: DataFrame, districts: DataFrame) -> DataFrame:
    """Median unit price, one row per bucket and one column per district."""
    codes = _district_codes(districts)
    scoped = sales.where(F.col("arr").isin(codes)).withColumn("surface_bucket", surface_bucket())
    medians = exact_quantiles(scoped, ["surface_bucket", "arr"], [("median", "eur_per_m2", 0.5)])
    wide = medians.groupBy("surface_bucket").pivot("arr", codes).agg(F.first("median"))
    out = bucket_dimension(sales.sparkSession).join(wide, "surface_bucket", "left")
    return out.orderBy("bucket_order").select(
        "surface_bucket", *[F.col(f"`{c}`").cast("double").alias(c) for c in codes]
    )


def bucket_count_matrix(sales: DataFrame, districts: DataFrame) -> DataFrame:
    """Sales count, one row per bucket and one column per district; empty
    cells are null."""
    codes = _district_codes(districts)
    scoped = sales.where(F.col("arr").isin(codes)).withColumn("surface_bucket", surface_bucket())
    wide = scoped.groupBy("surface_bucket").pivot("arr", codes).count()
    out = bucket_dimension(sales.sparkSession).join(wide, "surface_bucket", "left")
    return out.orderBy("bucket_order").select(
        "surface_bucket", *[F.col(f"`{c}`").cast("long").alias(c) for c in codes]
    )


def district_benchmarks(sales: DataFrame) -> DataFrame:
    """Per district over all sizes: count, median and quartiles."""
    specs = [("median", "eur_per_m2", 0.5), ("p25", "eur_per_m2", 0.25), ("p75", "eur_per_m2", 0.75)]
    return unit_price_stats(sales, ["arr"], specs).select("arr", "n", "median", "p25", "p75")


def band_benchmarks(sales: DataFrame) -> DataFrame:
    """Per district and comparables band: count and quantiles. Sales over
    250 m2 belong to no band; there is no minimum count."""
    banded = sales.withColumn("band", sale_band()).where(F.col("band").isNotNull())
    return unit_price_stats(banded, ["arr", "band"], _DISTRICT_QUANTILES).select(
        "arr", "band", "n", "median", "p10", "p25", "p75", "p90"
    )


def approx_district_benchmarks(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and quartiles from a mergeable sketch; each value's
    rank is within n / accuracy of its target. Counts are exact."""
    return sales.groupBy("arr").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("eur_per_m2", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select("arr", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p75"))


def approx_band_benchmarks(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    banded = sales.withColumn("band", sale_band()).where(F.col("band").isNotNull())
    return banded.groupBy("arr", "band").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("eur_per_m2", [0.10, 0.25, 0.5, 0.75, 0.90], accuracy).alias("_q"),
    ).select(
        "arr",
        "band",
        "n",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p25", "median", "p75", "p90"])],
    )


def district_gradient(sales: DataFrame) -> DataFrame:
    """Districts from the cheapest to the dearest median unit price."""
    medians = exact_quantiles(sales, ["arr"], [("median", "eur_per_m2", 0.5)])
    # One row per district: the global ordering window runs over a handful of rows.
    w = Window.orderBy(F.col("median").asc(), F.col("arr").asc())
    return medians.select("arr", "median", F.row_number().over(w).alias("position"))


def subject_gap(properties: DataFrame, band_stats: DataFrame) -> DataFrame:
    """Percent gap between each property's asking unit price and every
    district's band median. ``band_stats`` has one row per configured
    district (``arr``, ``median``); it is folded into one array row, so each
    property fans out over the districts through a scalar subquery, without
    a join on the data."""
    medians = band_stats.select(F.sort_array(F.collect_list(F.struct(F.col("arr"), F.col("median")))))
    priced = properties.where(
        (F.col("price_eur") > 0) & (F.col("surface_m2") > 0)
    ).select("id", (F.col("price_eur") / F.col("surface_m2")).alias("ask"))
    fanned = priced.select("id", "ask", F.explode(medians.scalar()).alias("_m"))
    return fanned.select(
        "id",
        F.col("_m.arr").alias("arr"),
        "ask",
        F.col("_m.median").alias("band_median"),
        ((F.col("ask") / F.col("_m.median") - 1) * 100).alias("gap_pct"),
    )
