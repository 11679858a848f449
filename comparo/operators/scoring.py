"""Score listings against sales benchmarks.

District and band benchmarks are aggregated once (one row per district, or
per district and band) and attached to the listings with left joins, so the
listings are never shuffled against the sales. The benchmark tables are
bounded by the number of districts times two bands, which is what makes
broadcasting them safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comparo.config import DEFAULTS, VerdictRules
from comparo.functions.exprs import beside, round_dp, round_int
from comparo.operators import enrich
from comparo.functions.ranks import exact_quantiles, with_rank
from comparo.operators.market import district_benchmarks, listing_band, sale_band

#: What a buyer looks at first: the central districts and the 16th, at good prices.
SELECTED_DISTRICTS = (*(str(arr) for arr in range(75101, 75110)), "75116")
GOOD_VERDICTS = ("underpriced", "below-band")

SCORE_COLUMNS = (
    "batch_id",
    "pos",
    "id",
    "price_per_m2",
    "dvf_arr_median",
    "dvf_arr_n",
    "dvf_band_label",
    "dvf_band_median",
    "dvf_band_p25",
    "dvf_band_p75",
    "dvf_band_n",
    "verdict",
    "premium_vs_median_pct",
)


def ask_per_m2() -> Column:
    p, s = F.col("price_eur"), F.col("surface_m2")
    return F.when(p.isNotNull() & (p != 0) & s.isNotNull() & (s != 0), p / s)


def verdict(ask: Column, p25: Column, p75: Column, rules: VerdictRules = DEFAULTS.verdict) -> Column:
    """Verdict on unrounded values; null without an ask or a band."""
    return (
        F.when(ask.isNull() | p25.isNull() | p75.isNull(), F.lit(None).cast("string"))
        .when(ask < p25 * F.lit(rules.under_factor), F.lit("underpriced"))
        .when(ask < p25, F.lit("below-band"))
        .when(ask <= p75, F.lit("in-band"))
        .when(ask <= p75 * F.lit(rules.over_factor), F.lit("above-band"))
        .otherwise(F.lit("overpriced"))
    )


def benchmark_levels(sales: DataFrame) -> DataFrame:
    """District statistics (level ``*``) and band statistics in one pass:
    each sale counts once for its district and once for its band."""
    levels = sales.select(
        "arr", "eur_per_m2", F.explode(F.array(F.lit("*"), sale_band())).alias("_level")
    ).where(F.col("_level").isNotNull())
    specs = [("median", "eur_per_m2", 0.5), ("p25", "eur_per_m2", 0.25), ("p75", "eur_per_m2", 0.75)]
    return exact_quantiles(levels, ["arr", "_level"], specs, with_count=True)


def attach_benchmarks(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Listings with unrounded district and band statistics attached. A
    listing in a district without sales, or a band without sales, keeps
    nulls."""
    return attach_levels(listings, benchmark_levels(sales))


def attach_levels(listings: DataFrame, stats: DataFrame) -> DataFrame:
    """``attach_benchmarks`` with statistics that are already computed."""
    arr_stats = stats.where(F.col("_level") == "*").select(
        "arr",
        F.col("n").alias("_arr_n"),
        F.col("median").alias("_arr_median"),
        F.col("p25").alias("_arr_p25"),
        F.col("p75").alias("_arr_p75"),
    )
    band_stats = stats.where(F.col("_level") != "*").select(
        "arr",
        F.col("_level").alias("_band"),
        F.col("n").alias("_band_n"),
        F.col("median").alias("_band_median"),
        F.col("p25").alias("_band_p25"),
        F.col("p75").alias("_band_p75"),
    )
    banded = listings.withColumn("_band", listing_band()).withColumn("_ask", ask_per_m2())
    joined = banded.join(F.broadcast(arr_stats), "arr", "left").join(
        F.broadcast(band_stats), ["arr", "_band"], "left"
    )
    return joined


def with_scores(joined: DataFrame, rules: VerdictRules = DEFAULTS.verdict) -> DataFrame:
    ask = F.col("_ask")
    raw = verdict(ask, F.col("_band_p25"), F.col("_band_p75"), rules)
    final = F.coalesce(raw, F.when(F.col("needs_data") == F.lit(True), F.lit("needs-data")))
    premium = (ask - F.col("_band_median")) / F.col("_band_median") * 100
    return joined.withColumns(
        {
            "price_per_m2": round_int(ask),
            "dvf_arr_median": round_int("_arr_median"),
            "dvf_arr_n": F.col("_arr_n").cast("long"),
            "dvf_band_label": F.when(F.col("_band_n").isNotNull(), F.col("_band")),
            "dvf_band_median": round_int("_band_median"),
            "dvf_band_p25": round_int("_band_p25"),
            "dvf_band_p75": round_int("_band_p75"),
            "dvf_band_n": F.col("_band_n").cast("long"),
            "_raw_verdict": raw,
            "verdict": final,
            "premium_vs_median_pct": round_dp(premium, 1),
        }
    )


def scored_listings(listings: DataFrame, sales: DataFrame, rules: VerdictRules = DEFAULTS.verdict) -> DataFrame:
    """All listing columns plus the scoring fields; one row per listing row.
    Internal unrounded fields keep a leading underscore."""
    return with_scores(attach_benchmarks(listings, sales), rules)


def score_listings(listings: DataFrame, sales: DataFrame) -> DataFrame:
    return scored_listings(listings, sales).select(*SCORE_COLUMNS)


def dated_premium() -> Column:
    return F.coalesce(enrich.is_dated() & (F.col("_ask") > F.col("_band_p75")), F.lit(False))


def dated_premium_flags(listings: DataFrame, sales: DataFrame) -> DataFrame:
    j = attach_benchmarks(listings, sales)
    return j.select("batch_id", "pos", enrich.is_dated().alias("dated"), dated_premium().alias("dated_premium"))


def listing_concerns(listings: DataFrame, sales: DataFrame) -> DataFrame:
    j = attach_benchmarks(listings, sales)
    return j.select("batch_id", "pos", enrich.concerns(dated_premium()).alias("concerns"))


def listing_strengths(listings: DataFrame) -> DataFrame:
    return listings.select("batch_id", "pos", enrich.strengths().alias("strengths"))


def listing_verdict_counts(listings: DataFrame, sales: DataFrame) -> DataFrame:
    s = scored_listings(listings, sales)
    return s.groupBy("arr", F.coalesce(F.col("verdict"), F.lit("none")).alias("verdict")).agg(
        F.count(F.lit(1)).alias("n")
    )


def needs_data_listings(listings: DataFrame, sales: DataFrame) -> DataFrame:
    s = scored_listings(listings.where(F.col("needs_data") == F.lit(True)), sales)
    return s.select(
        "batch_id",
        "pos",
        "id",
        (F.col("price_eur").isNotNull() & (F.col("price_eur") != 0)).alias("has_price"),
        (F.col("surface_m2").isNotNull() & (F.col("surface_m2") != 0)).alias("has_surface"),
        F.col("dvf_arr_median").alias("district_median"),
        F.coalesce(F.col("dvf_arr_n"), F.lit(0)).cast("long").alias("district_n"),
        "verdict",
    )


def filter_listings(scored: DataFrame, arrs=None, verdicts=None) -> DataFrame:
    """Multi-select on district and verdict; ``None`` keeps everything."""
    out = scored
    if arrs is not None:
        out = out.where(F.col("arr").isin(list(arrs)))
    if verdicts is not None:
        out = out.where(F.col("verdict").isin(list(verdicts)))
    return out


def listing_selection(listings: DataFrame, sales: DataFrame, arrs=SELECTED_DISTRICTS, verdicts=GOOD_VERDICTS, sort_by: str = "price_per_m2") -> DataFrame:
    """The valued listings of some districts and verdicts, numbered in the
    order of a column."""
    chosen = filter_listings(scored_listings(listings, sales), arrs, verdicts)
    return with_rank(chosen, [], [sort_by, "batch_id", "pos"], "position").select(
        "position", "batch_id", "pos", "id", "arr", "title", "price_eur", "surface_m2", "price_per_m2", "verdict", "premium_vs_median_pct"
    )


def sort_listings(scored: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """Sort on any column, with the listing position as a tie-breaker."""
    c = F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_last()
    return scored.orderBy(c, "batch_id", "pos")


def export_columns(scored: DataFrame) -> DataFrame:
    """The exported listing document: its keys and input fields with a resolved
    ``url``, plus link kind, tags and scoring fields."""
    base = [c for c in scored.columns if not c.startswith("_") and c not in SCORE_COLUMNS and c != "url"]
    return scored.select(
        "batch_id",
        "pos",
        "id",
        *base,
        enrich.resolved_url().alias("url"),
        enrich.url_kind(enrich.trimmed_url()).alias("url_kind"),
        enrich.renovation_tags().alias("renovation_tags"),
        *[c for c in SCORE_COLUMNS if c not in ("batch_id", "pos", "id")],
        enrich.analysis_text().alias("expert_analysis"),
    )


def listing_analysis_text(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """The Markdown explanation of every listing's valuation."""
    s = scored_listings(listings, sales)
    return s.select("batch_id", "pos", "id", "verdict", enrich.analysis_text().alias("expert_analysis"))


def scored_manifest(listings: DataFrame, sales: DataFrame, as_of=None) -> DataFrame:
    """One row: run date, listing count and rounded benchmarks of every
    district with sales."""
    stats = district_benchmarks(sales).select(
        "arr",
        F.struct(
            F.col("n").cast("long").alias("n"),
            round_int("median").alias("median"),
            round_int("p25").alias("p25"),
            round_int("p75").alias("p75"),
        ).alias("s"),
    )
    # One entry per district with sales.
    stats_row = stats.agg(F.map_from_entries(F.collect_list(F.struct("arr", "s"))).alias("arr_stats"))
    count_row = listings.agg(F.count(F.lit(1)).alias("n_listings"))
    run_date = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return beside(count_row, stats_row).select(run_date.alias("as_of"), "n_listings", "arr_stats")
