"""Price distributions for charts: pooled range, histogram, box figures,
kernel density and a comps overlay, as tables rather than pictures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comparo.config import DENSITY_POINTS, HISTOGRAM_BINS, HISTOGRAM_RANGE, WIDE_COMPS_BAND
from comparo.functions.exprs import scalar_struct
from comparo.functions.ranks import exact_quantiles
from comparo.operators.market import filter_surface_band, unit_price_stats

#: Terms of the series that stands for a cell of sales in a density.
_TERMS = 20


def pooled_range(sales: DataFrame, lo_q: float = HISTOGRAM_RANGE[0], hi_q: float = HISTOGRAM_RANGE[1]) -> DataFrame:
    """One row: count, pooled p2 and p99, minimum and maximum unit price."""
    q = exact_quantiles(
        sales,
        [],
        [("p2", "eur_per_m2", lo_q), ("p99", "eur_per_m2", hi_q)],
        extra=[F.min("eur_per_m2").alias("min_eur_m2"), F.max("eur_per_m2").alias("max_eur_m2")],
        with_count=True,
    )
    return q.select("n", "p2", "p99", "min_eur_m2", "max_eur_m2")


def price_histogram(sales: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per-district counts in equal-width bins shared by all districts, from
    the pooled p2 to p99. The top bin holds its right edge; values outside are
    dropped; equal bounds give one bin. Every district with sales gets every
    bin, zero counts included."""
    rng = pooled_range(sales).select(
        F.col("p2").alias("lo"),
        F.col("p99").alias("hi"),
        F.when(F.col("p99") > F.col("p2"), F.lit(bins)).otherwise(F.lit(1)).alias("nb"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # The range is one row, read on every row as a scalar subquery.
    r = scalar_struct(rng)

    def with_range(df):
        return df.select("*", r.alias("_r")).select(
            *df.columns, *[F.col("_r")[c].alias(c) for c in ("lo", "hi", "nb", "w")]
        )

    scoped = with_range(sales.select("arr", "eur_per_m2"))
    x, lo, w, nb = F.col("eur_per_m2"), F.col("lo"), F.col("w"), F.col("nb")
    guess = F.least(F.greatest(F.floor((x - lo) / w).cast("int"), F.lit(0)), nb - 1)
    guess = F.when(nb == 1, F.lit(0)).otherwise(guess)
    # Correct the guess against the exact bin edges lo + b*w.
    down = F.when((guess > 0) & (x < lo + guess * w), guess - 1).otherwise(guess)
    fixed = F.when((down < nb - 1) & (x >= lo + (down + 1) * w), down + 1).otherwise(down)
    # One aggregate per district with one conditional count per bin: a single
    # pass over the sales, no join, and every district with sales gets every
    # bin (zero counts included) even when all its sales fall outside.
    in_range = (x >= lo) & (x <= F.col("hi"))
    binned = scoped.select("arr", F.when(in_range, fixed + 1).alias("_bin"))
    counts = binned.groupBy("arr").agg(*[F.count_if(F.col("_bin") == i).alias(f"_c{i}") for i in range(1, bins + 1)])
    cells = with_range(counts).select(
        "arr", "lo", "w", "nb",
        F.posexplode(F.slice(F.array(*[F.col(f"_c{i}") for i in range(1, bins + 1)]), 1, F.col("nb"))).alias("_pos", "n"),
    )
    b = F.col("_pos") + 1
    bin_lo = F.when(F.col("nb") == 1, F.col("lo")).otherwise(F.col("lo") + (b - 1) * F.col("w"))
    bin_hi = F.when(F.col("nb") == 1, F.col("lo")).otherwise(F.col("lo") + b * F.col("w"))
    return cells.select(
        "arr",
        b.cast("int").alias("bin"),
        bin_lo.alias("bin_lo"),
        bin_hi.alias("bin_hi"),
        F.col("n").cast("long").alias("n"),
    )


def box_stats(sales: DataFrame) -> DataFrame:
    """Per district: count, quartiles, median and extremes of unit price."""
    specs = [("p25", "eur_per_m2", 0.25), ("median", "eur_per_m2", 0.5), ("p75", "eur_per_m2", 0.75)]
    extra = [F.min("eur_per_m2").alias("min_eur_m2"), F.max("eur_per_m2").alias("max_eur_m2")]
    return unit_price_stats(sales, ["arr"], specs, extra).select(
        "arr", "n", "p25", "median", "p75", "min_eur_m2", "max_eur_m2"
    )


def price_density(sales: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of unit price per district at ``points``
    evenly spaced values from its minimum to its maximum, with Scott's
    bandwidth ``h = stddev_samp * n^(-1/5)``. Districts with fewer than two
    sales or zero spread have no rows.

    Sales are summed up in cells a quarter of a bandwidth wide. Within a cell the
    kernel is a power series in the distance from its middle, so a few sums per
    cell stand for all its sales at every grid point (a fast Gauss transform).
    The series is cut where it no longer changes the first nine digits."""
    params = (
        sales.groupBy("arr")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp("eur_per_m2").alias("_sd"),
            F.min("eur_per_m2").alias("_min"),
            F.max("eur_per_m2").alias("_max"),
        )
        .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
        .where((F.col("_n") >= 2) & (F.col("_h") > 0))
    )
    # One row per district.
    joined = sales.select("arr", "eur_per_m2").join(F.broadcast(params), "arr")
    width, scale = F.col("_h") / 4, F.col("_h") * math.sqrt(2)
    placed = joined.withColumn("_cell", F.floor((F.col("eur_per_m2") - F.col("_min")) / width))
    placed = placed.withColumn("_middle", F.col("_min") + (F.col("_cell") + 0.5) * width)
    placed = placed.withColumn("_t", (F.col("eur_per_m2") - F.col("_middle")) / scale)
    district = ["arr", "_n", "_h", "_min", "_max"]
    sums = [F.sum(F.pow("_t", F.lit(float(k)))).alias(f"_s{k}") for k in range(1, _TERMS)]
    cells = placed.groupBy(*district, "_cell", "_middle").agg(F.count(F.lit(1)).cast("double").alias("_s0"), *sums)
    # exp(-(u - t)^2) = exp(-u^2) * sum over j, m of (2u)^j / j! * (-1)^m / m! * t^(j + 2m)
    series = [
        sum((F.col(f"_s{j + 2 * m}") * ((-1) ** m * 2.0**j / math.factorial(j) / math.factorial(m)) for m in range((_TERMS - j + 1) // 2)), F.lit(0.0))
        for j in range(_TERMS)
    ]
    grid = cells.select(
        *district, "_middle", *[c.alias(f"_q{j}") for j, c in enumerate(series)], F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    )
    grid = grid.withColumn("g", F.col("_min") + F.col("i") * (F.col("_max") - F.col("_min")) / F.lit(float(points - 1)))
    grid = grid.withColumn("_u", (F.col("g") - F.col("_middle")) / scale)
    value = F.lit(0.0)
    for j in reversed(range(_TERMS)):
        value = value * F.col("_u") + F.col(f"_q{j}")
    kernels = grid.withColumn("_kernels", F.exp(-F.col("_u") * F.col("_u")) * value)
    total = F.sum("_kernels") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))
    return kernels.groupBy("arr", "_n", "_h", "i", "g").agg(total.alias("density")).select("arr", F.col("i").cast("int").alias("i"), "g", "density")


def comps_overlay(sales: DataFrame, listings: DataFrame, band=WIDE_COMPS_BAND) -> DataFrame:
    """Wide-band sales and listings as one table of points per district."""
    s = filter_surface_band(sales, band[0], band[1], "both").select(
        F.lit("sale").alias("kind"),
        "arr",
        F.col("id_mutation").alias("ref"),
        "surface",
        F.col("valeur_fonciere").alias("price"),
        F.lit(None).cast("string").alias("label"),
    )
    lst = listings.where(
        F.col("surface_m2").between(band[0], band[1]) & F.col("price_eur").isNotNull()
    ).select(
        F.lit("listing").alias("kind"),
        "arr",
        F.concat_ws(":", F.col("batch_id").cast("string"), F.col("pos").cast("string")).alias("ref"),
        F.col("surface_m2").alias("surface"),
        F.col("price_eur").alias("price"),
        F.col("title").alias("label"),
    )
    return s.unionByName(lst)
