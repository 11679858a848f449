"""Purchase cost, holding cost, rental yield and resale return over tables
of properties and scenario grids.

Scenario values are a small configuration table: single-row kinds are rates,
multi-row kinds are dimensions with an ordinal. Rates become literals and each
dimension becomes an array that every property explodes over, so a property
table of any size is costed in one pass with no join. Results are computed
unrounded and rounded once on output: euros to integers and percentages to
two decimals, half-even.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comparo.config import MID_RENT_ORDINAL, RATE_KINDS
from comparo.functions.exprs import round_dp, round_int


@dataclass(frozen=True)
class Scenarios:
    rates: dict[str, float]
    dims: dict[str, list[tuple[int, float | None]]]

    def rate(self, kind: str) -> Column:
        return F.lit(float(self.rates[kind]))

    def dim(self, kind: str) -> Column:
        """The dimension as an array of (ordinal, value) structs."""
        values = self.dims.get(kind, [])
        return F.array(
            *[
                F.struct(F.lit(o).cast("int").alias("ordinal"), F.lit(v).cast("double").alias("value"))
                for o, v in values
            ]
        )


def load_scenarios(scenario_values: DataFrame) -> Scenarios:
    """Read the scenario table (a few dozen rows of configuration)."""
    rows = scenario_values.select("kind", "ordinal", "value").distinct().collect()
    by_kind: dict[str, dict[int, float | None]] = {}
    for r in rows:
        by_kind.setdefault(r["kind"], {})[r["ordinal"]] = r["value"]
    rates = {k: v[min(v)] for k, v in by_kind.items() if k in RATE_KINDS}
    dims = {k: sorted(v.items()) for k, v in by_kind.items() if k not in RATE_KINDS}
    return Scenarios(rates, dims)


def expand(df: DataFrame, dim: Column, prefix: str) -> DataFrame:
    """One row per input row and dimension entry: ``{prefix}_ordinal`` and
    ``{prefix}_value``."""
    out = df.select("*", F.explode(dim).alias("_dim"))
    return out.select(
        *df.columns,
        F.col("_dim.ordinal").alias(f"{prefix}_ordinal"),
        F.col("_dim.value").alias(f"{prefix}_value"),
    )


def price_scenarios(properties: DataFrame, sc: Scenarios) -> DataFrame:
    """Each property under each purchase-price scenario: a target unit price
    times surface (rounded), or the full ask when the target is null."""
    e = expand(properties, sc.dim("price_target"), "price")
    p = F.when(
        F.col("price_value").isNotNull(), F.bround(F.col("price_value") * F.col("surface_m2"), 0)
    ).otherwise(F.col("price_eur"))
    return e.select(
        "id",
        F.col("price_ordinal").cast("int").alias("price_ordinal"),
        F.col("price_value").alias("target"),
        F.col("surface_m2").alias("surface"),
        p.cast("double").alias("price"),
        "charges_yr_eur",
        "taxe_fonciere_eur",
        "insurance_yr_eur",
    )


def priced(properties: DataFrame, sc: Scenarios) -> DataFrame:
    """Price scenarios with a price and a surface, plus basis and carry."""
    ps = price_scenarios(properties, sc).where(F.col("price").isNotNull() & F.col("surface").isNotNull())
    P = F.col("price")
    carry = (
        F.col("charges_yr_eur") + F.col("taxe_fonciere_eur") + F.col("insurance_yr_eur")
        + P * sc.rate("maintenance_rate") + P * sc.rate("wealth_tax_rate")
    )
    return ps.withColumn("basis", P * (F.lit(1.0) + sc.rate("notary_rate"))).withColumn("carry", carry)


def acquisition_costs(pr: DataFrame, sc: Scenarios) -> DataFrame:
    e = expand(pr, sc.dim("renovation_budget"), "renovation")
    P, R = F.col("price"), F.col("renovation_value")
    notary = P * sc.rate("notary_rate")
    all_in = P + notary + R
    return e.select(
        "id",
        "price_ordinal",
        F.col("renovation_ordinal").cast("int").alias("renovation_ordinal"),
        "price",
        round_int(notary).alias("notary"),
        R.alias("renovation"),
        round_int(all_in).alias("all_in"),
        round_int(all_in / F.col("surface")).alias("all_in_per_m2"),
    )


def carrying_costs(pr: DataFrame, sc: Scenarios) -> DataFrame:
    P = F.col("price")
    return pr.select(
        "id",
        "price_ordinal",
        F.col("charges_yr_eur").alias("charges"),
        F.col("taxe_fonciere_eur").alias("tax"),
        F.col("insurance_yr_eur").alias("insurance"),
        round_int(P * sc.rate("maintenance_rate")).alias("maintenance"),
        round_int(P * sc.rate("wealth_tax_rate")).alias("wealth_tax"),
        round_int("carry").alias("annual"),
        round_int(F.col("carry") / 12).alias("monthly"),
    )


def rental_yields(pr: DataFrame, sc: Scenarios) -> DataFrame:
    e = expand(pr, sc.dim("rent_eur_m2_month"), "rent")
    gross = F.col("rent_value") * F.col("surface") * 12
    effective = gross * (F.lit(1.0) - sc.rate("vacancy_rate"))
    fee = effective * sc.rate("management_rate")
    pre = effective - fee - F.col("carry")
    post = F.when(pre > 0, pre * (F.lit(1.0) - sc.rate("rental_tax_rate"))).otherwise(pre)
    basis = F.col("basis")
    return e.select(
        "id",
        "price_ordinal",
        F.col("rent_ordinal").cast("int").alias("rent_ordinal"),
        round_int(gross).alias("gross"),
        round_int(effective).alias("effective"),
        round_int(F.col("carry") + fee).alias("cost"),
        round_int(pre).alias("pre_tax"),
        round_int(post).alias("post_tax"),
        round_dp(gross / basis * 100, 2).alias("gross_yield_pct"),
        round_dp(pre / basis * 100, 2).alias("net_yield_pct"),
        round_dp(post / basis * 100, 2).alias("post_tax_yield_pct"),
    )


def exit_returns(pr: DataFrame, sc: Scenarios) -> DataFrame:
    e = expand(expand(pr, sc.dim("growth_rate"), "growth"), sc.dim("hold_years"), "hold")
    P, g, y = F.col("price"), F.col("growth_value"), F.col("hold_value")
    exit_ = P * F.pow(F.lit(1.0) + g, y)
    net = exit_ * (F.lit(1.0) - sc.rate("exit_fee_rate"))
    basis = F.col("basis")
    annual = F.when(net > 0, (F.pow(net / basis, F.lit(1.0) / y) - 1) * 100)
    return e.select(
        "id",
        "price_ordinal",
        F.col("growth_ordinal").cast("int").alias("growth_ordinal"),
        F.col("hold_ordinal").cast("int").alias("hold_ordinal"),
        round_int(exit_).alias("exit"),
        round_int(net).alias("net"),
        round_int(basis).alias("basis"),
        round_int(net - basis).alias("gain"),
        round_dp(annual, 2).alias("annual_return_pct"),
    )


def break_even_growth(pr: DataFrame, sc: Scenarios) -> DataFrame:
    e = expand(pr, sc.dim("hold_years"), "hold")
    y = F.col("hold_value")
    rate = (F.pow(F.col("basis") / (F.lit(1.0) - sc.rate("exit_fee_rate")) / F.col("price"), F.lit(1.0) / y) - 1) * 100
    return e.select(
        "id",
        "price_ordinal",
        F.col("hold_ordinal").cast("int").alias("hold_ordinal"),
        round_dp(rate, 2).alias("break_even_pct"),
    )


def buy_vs_rent(pr: DataFrame, sc: Scenarios, mid_ordinal: int = MID_RENT_ORDINAL) -> DataFrame:
    mid = dict(sc.dims.get("rent_eur_m2_month", [])).get(mid_ordinal)
    m = F.lit(mid).cast("double")
    opportunity = F.col("basis") * sc.rate("opportunity_rate")
    own = F.col("carry") + opportunity
    rent = m * F.col("surface") * 12
    gap = own - rent
    return pr.select(
        "id",
        "price_ordinal",
        round_int("basis").alias("basis"),
        round_int("carry").alias("carry"),
        round_int(opportunity).alias("opportunity"),
        round_int(own).alias("own"),
        round_int(rent).alias("rent"),
        round_int(gap).alias("gap"),
        round_dp(F.when(gap < 0, 0.0).otherwise(gap) / F.col("price") * 100, 2).alias("growth_needed_pct"),
    )


def listing_carrying_costs(listings: DataFrame, sc: Scenarios) -> DataFrame:
    """Annual holding cost of each listing at its asking price, from its own
    charges and property tax (insurance is not known for listings)."""
    P = F.col("price_eur")
    maint = P * sc.rate("maintenance_rate")
    wealth = P * sc.rate("wealth_tax_rate")
    annual = F.col("charges_yr_eur") + F.col("taxe_fonciere_eur") + maint + wealth
    return listings.where(P.isNotNull()).select(
        "batch_id",
        "pos",
        "id",
        round_int(maint).alias("maintenance"),
        round_int(wealth).alias("wealth_tax"),
        round_int(annual).alias("annual"),
        round_int(annual / 12).alias("monthly"),
    )


def listing_owning_case(listings: DataFrame, growth: DataFrame, sc: Scenarios) -> DataFrame:
    """Yearly price growth that makes owning a listing cost no more than renting
    the same surface, against the growth ``(arr, delivered_pct)`` of its district."""
    price = F.col("price_eur")
    carry = F.col("charges_yr_eur") + F.col("taxe_fonciere_eur") + price * sc.rate("maintenance_rate") + price * sc.rate("wealth_tax_rate")
    own = carry + price * (F.lit(1.0) + sc.rate("notary_rate")) * sc.rate("opportunity_rate")
    rent = F.lit(dict(sc.dims.get("rent_eur_m2_month", [])).get(MID_RENT_ORDINAL)).cast("double") * F.col("surface_m2") * 12
    gap = own - rent
    needed = F.when(gap < 0, 0.0).otherwise(gap) / price * 100
    priced = listings.where("price_eur > 0 AND surface_m2 > 0").join(growth, "arr", "left")
    return priced.select(
        "batch_id", "pos", "id", own.alias("own"), rent.alias("rent"), needed.alias("needed_pct"), "delivered_pct",
        (F.col("delivered_pct") >= needed).alias("met"),
    )


def listing_yield_screen(scored: DataFrame, sc: Scenarios, verdicts=("underpriced", "below-band")) -> DataFrame:
    """Gross rental yield at the asking price of every listing with one of
    ``verdicts``, for each rent scenario."""
    hits = scored.where(F.col("verdict").isin(*verdicts)).select("batch_id", "pos", "id", "verdict", "price_eur", "surface_m2")
    e = expand(hits, sc.dim("rent_eur_m2_month"), "rent")
    basis = F.col("price_eur") * (F.lit(1.0) + sc.rate("notary_rate"))
    gross = F.col("rent_value") * F.col("surface_m2") * 12
    return e.select(
        "batch_id",
        "pos",
        "id",
        "verdict",
        F.col("rent_ordinal").cast("int").alias("rent_ordinal"),
        gross.alias("gross_rent"),
        round_dp(gross / basis * 100, 2).alias("gross_yield_pct"),
    )


def renovation_headroom(benchmarked: DataFrame, sc: Scenarios) -> DataFrame:
    """What is left of each listing's value as a renovated apartment after price,
    notary fees and each renovation budget. That value is its surface at the
    upper quartile of comparable sales; without such sales it is unknown.
    ``benchmarked`` are listings with their band's statistics attached."""
    priced = expand(benchmarked.where("price_eur > 0 AND surface_m2 > 0"), sc.dim("renovation_budget"), "renovation")
    costed = priced.where("renovation_value IS NOT NULL").withColumn("all_in", F.col("price_eur") * (1 + sc.rate("notary_rate")) + F.col("renovation_value"))
    left = F.col("_band_p75") * F.col("surface_m2") - F.col("all_in")
    return costed.select(
        F.col("batch_id").cast("long").alias("batch_id"), F.col("pos").cast("int").alias("pos"), "renovation_ordinal", "id", "all_in",
        (F.col("all_in") / F.col("surface_m2")).alias("all_in_per_m2"), F.col("_band_p75").alias("band_p75"),
        left.alias("headroom"), (left >= 0).alias("worthwhile"),
    )
