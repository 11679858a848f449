"""Street-level comparables inside one district.

Street clusters are an ordered rule table (cluster, priority, keyword). The
rules are configuration, so they are compiled into one ``CASE WHEN`` over
``contains`` tests: no join, and the whole classification stays inside the
generated code of one stage.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from comparo.config import DEFAULT_CLUSTER, HOT_DISTRICT, WIDE_COMPS_BAND
from comparo.functions.ranks import exact_quantiles, with_rank
from comparo.functions.staging import stage
from comparo.operators.market import filter_surface_band, unit_price_stats
from comparo.operators.scoring import ask_per_m2

#: Words that people leave out of street names or add to them.
LINKING_WORDS = ("DE", "DU", "DES", "LA", "LE", "LES", "L", "D")


def street_key(adresse: str | Column = "adresse") -> Column:
    """The street upper-cased, null read as empty; spaces and accents kept."""
    c = F.col(adresse) if isinstance(adresse, str) else adresse
    return F.upper(F.coalesce(c, F.lit("")))


def load_cluster_rules(rules: DataFrame) -> list[tuple[str, list[str]]]:
    """Clusters in the order they are tried (priority, then name), each with
    its keywords. The rule table is a few dozen rows of configuration."""
    rows = rules.where(F.col("keyword").isNotNull()).select("cluster", "priority", "keyword").distinct().collect()
    order: dict[str, int] = {}
    words: dict[str, list[str]] = {}
    for r in rows:
        order[r["cluster"]] = min(order.get(r["cluster"], r["priority"]), r["priority"])
        words.setdefault(r["cluster"], [])
        if r["keyword"] not in words[r["cluster"]]:
            words[r["cluster"]].append(r["keyword"])
    ranked = sorted(order, key=lambda c: (order[c], c))
    return [(c, sorted(words[c])) for c in ranked]


def cluster_expr(key: Column, rules: list[tuple[str, list[str]]], default: str = DEFAULT_CLUSTER) -> Column:
    expr = None
    for cluster, words in rules:
        cond = None
        for w in words:
            t = key.contains(F.lit(w))
            cond = t if cond is None else (cond | t)
        if cond is None:
            continue
        expr = F.when(cond, F.lit(cluster)) if expr is None else expr.when(cond, F.lit(cluster))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def with_street_cluster(sales: DataFrame, rules: DataFrame, default: str = DEFAULT_CLUSTER) -> DataFrame:
    compiled = load_cluster_rules(rules)
    keyed = sales.withColumn("street_key", street_key())
    return keyed.withColumn("cluster", cluster_expr(F.col("street_key"), compiled, default))


def sale_street_clusters(sales: DataFrame, rules: DataFrame, arr: str = HOT_DISTRICT) -> DataFrame:
    """Every sale of the district with its street key and cluster."""
    labelled = with_street_cluster(sales.where(F.col("arr") == arr), rules)
    return labelled.select("id_mutation", "street_key", "cluster", "surface", "eur_per_m2")


def cluster_summary(sales: DataFrame, rules: DataFrame, arr: str = HOT_DISTRICT, band=WIDE_COMPS_BAND) -> DataFrame:
    """Wide-band statistics per street cluster, ranked by median (highest
    first, ties by name). Empty clusters are absent."""
    scoped = filter_surface_band(sales.where(F.col("arr") == arr), band[0], band[1], "both")
    labelled = with_street_cluster(scoped, rules)
    specs = [
        ("median_eur_m2", "eur_per_m2", 0.5),
        ("p25", "eur_per_m2", 0.25),
        ("p75", "eur_per_m2", 0.75),
        ("median_surface", "surface", 0.5),
        ("median_price", "valeur_fonciere", 0.5),
    ]
    stats = unit_price_stats(labelled, ["cluster"], specs)
    # One row per cluster: a handful of rows.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("median_eur_m2").desc(), F.col("cluster").asc())
    return stats.select(
        "cluster", "n", "median_eur_m2", "p25", "p75", "median_surface", "median_price",
        F.row_number().over(w).alias("rank"),
    )


def street_keyword_comps(sales: DataFrame, rules: DataFrame, arr: str = HOT_DISTRICT) -> DataFrame:
    """For each keyword, the district's sales on matching streets, cheapest
    first. A sale matching several keywords appears under each. Matching is
    an array filter per sale over the keyword list, not a join."""
    keywords = sorted({w for _, words in load_cluster_rules(rules) for w in words})
    scoped = sales.where(F.col("arr") == arr).withColumn("_key", street_key())
    kw = F.array(*[F.lit(k) for k in keywords]) if keywords else F.array().cast("array<string>")
    matched = scoped.select(
        "*", F.explode(F.filter(kw, lambda k: F.col("_key").contains(k))).alias("keyword")
    )
    ranked = with_rank(matched, ["keyword"], ["eur_per_m2", "id_mutation"], name="rank")
    return ranked.select(
        "keyword",
        "id_mutation",
        "date_mutation",
        "numero",
        "adresse",
        "surface",
        "valeur_fonciere",
        "eur_per_m2",
        F.col("rank").cast("int").alias("rank"),
    )


def street_pattern_sales(sales: DataFrame, pattern: str = r"(^| )SAL") -> DataFrame:
    """Sales of all districts in whose upper-case street name a regular
    expression is found. The default finds words that begin with SAL."""
    found = sales.withColumn("street", street_key()).where(F.col("street").rlike(pattern))
    return found.select("arr", "id_mutation", "date_mutation", "numero", "street", "surface", "valeur_fonciere", "eur_per_m2")


@F.pandas_udf(StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    """Accented letters as a letter and its marks, which Spark can't do itself."""
    return texts.str.normalize("NFD")


def plain_street(name: str) -> Column:
    """A street name's words in upper case, without accents, punctuation and
    linking words; null if none is left."""
    plain = F.regexp_replace(_decomposed(F.upper(F.coalesce(name, F.lit("")))), r"\p{M}+", "")
    words = F.filter(F.split(plain, r"[^\p{L}\p{Nd}]+"), lambda w: (w != "") & ~w.isin(*LINKING_WORDS))
    return F.nullif(F.array_join(words, " "), F.lit(""))


def listing_street_sales(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Each listing's asking price against the sales of its own street. Streets
    are summed up before they meet listings, so a street with very many sales
    is one row in the join."""
    sold = sales.select("arr", plain_street("adresse").alias("street_key"), "eur_per_m2", "date_mutation")
    sold = stage(sold.where("arr IS NOT NULL AND street_key IS NOT NULL"), "street-sales")
    keys, extremes = ["arr", "street_key"], [F.min("eur_per_m2").alias("low"), F.max("eur_per_m2").alias("high")]
    streets = exact_quantiles(sold, keys, [("median", "eur_per_m2", 0.5)], extra=extremes, with_count=True)
    streets = streets.join(sold.groupBy(keys).agg(F.max("date_mutation").alias("last_date")), keys)
    listed = listings.select("batch_id", "pos", "id", "arr", plain_street("street").alias("street_key"), ask_per_m2().alias("_ask"))
    return listed.join(streets, ["arr", "street_key"], "left").select(
        F.col("batch_id").cast("long").alias("batch_id"), F.col("pos").cast("int").alias("pos"), "id", "street_key",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), "low", "median", "high", "last_date",
        ((F.col("_ask") / F.col("median") - 1) * 100).alias("ask_gap_pct"),
    )
