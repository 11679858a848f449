"""Collapse registry lots into one clean row per sale.

A sale is ``(arr, id_mutation)``: ids are unique per district, and a sale
filed under two districts is kept in each at its full price. Cleaning is one
aggregation with conditional aggregates, so it costs one shuffle on the sale
key: resale lines are grouped once, a sale is *mixed* when any of its lines
has a non-null type other than apartment, and the sale's values come from its
usable apartment lines only. Filtering apartments before grouping would be
wrong, since it would hide the outbuilding lines that reveal a mixed sale.

"First" values follow ``row_seq`` (the line order of the registry files), and
skip nulls, so the result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comparo.config import ANALYSIS, SCORING, CleaningProfile
from comparo.functions.exprs import district_code_from_file

SALE_COLUMNS = (
    "arr",
    "id_mutation",
    "date_mutation",
    "valeur_fonciere",
    "surface",
    "pieces",
    "adresse",
    "numero",
    "code_postal",
    "code_commune",
    "n_rows",
    "eur_per_m2",
)


def parse_sale_dates(lots: DataFrame) -> DataFrame:
    """Parse ``date_mutation``; anything but a valid yyyy-mm-dd becomes null."""
    return lots.withColumn("date_mutation", F.try_to_date(F.col("date_mutation"), "yyyy-MM-dd"))


def with_district(lots: DataFrame) -> DataFrame:
    """``arr`` is the five-digit district code in the line's source file."""
    return lots.withColumn("arr", district_code_from_file("source_file"))


def _usable(profile: CleaningProfile) -> Column:
    return (
        (F.col("type_local") == profile.apartment_type)
        & (F.col("valeur_fonciere") > 0)
        & (F.col("surface_reelle_bati") > 0)
    )


def _first_usable(c: str, usable: Column) -> Column:
    value = F.col(c)
    return F.min_by(value, F.when(usable & value.isNotNull(), F.col("row_seq")))


def collapse_lots(lots: DataFrame, profile: CleaningProfile = SCORING, resale_only: bool = True) -> DataFrame:
    """One row per sale with the facts needed to clean or quarantine it.

    Columns: arr, id_mutation, has_resale, mixed, n_rows (usable resale
    apartment lines), the first non-null date, price, street, number,
    postcode and commune of those lines, summed surface and rooms, and
    eur_per_m2. With ``resale_only`` the non-resale lines are filtered before
    the shuffle, which is all that clean sales need."""
    lines = with_district(lots).where(F.col("id_mutation").isNotNull())
    if resale_only:
        lines = lines.where(F.col("nature_mutation") == profile.resale_nature)
        resale = F.lit(True)
    else:
        resale = F.coalesce(F.col("nature_mutation") == profile.resale_nature, F.lit(False))
    lines = parse_sale_dates(lines)
    other_type = F.col("type_local").isNotNull() & (F.col("type_local") != profile.apartment_type)
    usable = F.coalesce(resale & _usable(profile), F.lit(False))
    # Partition the lines on the sale key before grouping: the aggregate then
    # needs no exchange of its own, and its sort runs once, on the reduce
    # side, instead of also sorting every scan task's lines for a partial
    # aggregate that would only fold the few lots of each sale.
    sales = lines.repartition("arr", "id_mutation").groupBy("arr", "id_mutation").agg(
        F.bool_or(resale).alias("has_resale"),
        F.bool_or(resale & other_type).alias("mixed"),
        F.count_if(usable).alias("n_rows"),
        _first_usable("date_mutation", usable).alias("date_mutation"),
        _first_usable("valeur_fonciere", usable).alias("valeur_fonciere"),
        F.sum(F.when(usable, F.col("surface_reelle_bati"))).alias("surface"),
        F.coalesce(F.sum(F.when(usable, F.col("nombre_pieces_principales"))), F.lit(0)).cast("long").alias("pieces"),
        _first_usable("adresse_nom_voie", usable).alias("adresse"),
        _first_usable("adresse_numero", usable).alias("numero"),
        _first_usable("code_postal", usable).alias("code_postal"),
        _first_usable("code_commune", usable).alias("code_commune"),
    )
    return sales.withColumn(
        "eur_per_m2", F.when(F.col("n_rows") > 0, F.col("valeur_fonciere") / F.col("surface"))
    )


def _in_range(profile: CleaningProfile) -> Column:
    return F.col("eur_per_m2").between(F.lit(profile.min_eur_m2), F.lit(profile.max_eur_m2))


def clean_sales(lots: DataFrame, profile: CleaningProfile = SCORING) -> DataFrame:
    """Clean resale-apartment sales trimmed to the profile's unit-price range."""
    sales = collapse_lots(lots, profile, resale_only=True)
    kept = sales.where(~F.col("mixed") & (F.col("n_rows") > 0) & _in_range(profile))
    return kept.select(*SALE_COLUMNS)


def clean_sales_analysis(lots: DataFrame) -> DataFrame:
    return clean_sales(lots, ANALYSIS)


def clean_sales_scoring(lots: DataFrame) -> DataFrame:
    return clean_sales(lots, SCORING)


def cleaning_quarantine(lots: DataFrame, profile: CleaningProfile = ANALYSIS) -> DataFrame:
    """Every sale that cleaning drops, with the first rule that drops it:
    ``not_resale``, ``mixed``, ``unmeasured``, ``too_cheap`` or ``too_dear``."""
    sales = collapse_lots(lots, profile, resale_only=False)
    reason = (
        F.when(~F.col("has_resale"), F.lit("not_resale"))
        .when(F.col("mixed"), F.lit("mixed"))
        .when(F.col("n_rows") == 0, F.lit("unmeasured"))
        .when(F.col("eur_per_m2") < profile.min_eur_m2, F.lit("too_cheap"))
        .when(F.col("eur_per_m2") > profile.max_eur_m2, F.lit("too_dear"))
    )
    out = sales.select(
        "arr",
        "id_mutation",
        reason.alias("reason"),
        F.when(F.col("has_resale") & ~F.col("mixed") & (F.col("n_rows") > 0), F.col("eur_per_m2")).alias("eur_per_m2"),
    )
    return out.where(F.col("reason").isNotNull())


def cleaning_counts(lots: DataFrame) -> DataFrame:
    """Per district: raw lines against the clean sales of both profiles.

    One collapse serves both profiles, since they differ only in the upper
    unit-price bound."""
    raw = with_district(lots).groupBy("arr").agg(F.count(F.lit(1)).alias("raw_rows"))
    sales = collapse_lots(lots, SCORING, resale_only=True).where(~F.col("mixed") & (F.col("n_rows") > 0))
    counts = sales.groupBy("arr").agg(
        F.count_if(_in_range(ANALYSIS)).alias("analysis_sales"),
        F.count_if(_in_range(SCORING)).alias("scoring_sales"),
    )
    return raw.join(counts, "arr", "left").select(
        "arr",
        "raw_rows",
        F.coalesce("analysis_sales", F.lit(0)).alias("analysis_sales"),
        F.coalesce("scoring_sales", F.lit(0)).alias("scoring_sales"),
    )


def sales_by_date(sales: DataFrame) -> DataFrame:
    """Sales numbered 1..n by date, oldest first and undated last, ties by
    district then sale id. The numbering is a distributed global rank."""
    from comparo.functions.ranks import with_rank

    ranked = with_rank(
        sales,
        [],
        [F.col("date_mutation").asc_nulls_last(), F.col("arr").asc(), F.col("id_mutation").asc()],
        name="seq",
    )
    return ranked.select(
        F.col("seq").cast("long").alias("seq"),
        "arr",
        "id_mutation",
        "date_mutation",
        "valeur_fonciere",
        "surface",
        "eur_per_m2",
    )
