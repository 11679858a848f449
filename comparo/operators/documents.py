"""Listings as JSON documents that keep every member they came with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comparo.operators import enrich, ingest
from comparo.operators.scoring import SCORE_COLUMNS, scored_listings

#: What a valuation adds to a listing.
VALUE_COLUMNS = SCORE_COLUMNS[3:]


def members(json: Column) -> Column:
    """The members of a JSON object, each as a variant."""
    return F.try_variant_get(F.try_parse_json(json), "$", "map<string,variant>")


def with_members(json: Column, values: dict[str, Column]) -> Column:
    """A JSON object with ``values`` as members, nulls included. They replace
    members of the same name; all others stay."""
    added = members(F.to_json(F.struct(*[v.alias(name) for name, v in values.items()]), {"ignoreNullFields": "false"}))
    # The names are literals: the filter runs for every member, the values are worked out once.
    kept = F.map_filter(members(json), lambda name, _: ~name.isin(*values))
    return F.to_json(F.map_concat(kept, added))


def scored_documents(scored: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """``(document)``: each scored listing as exported. The members are those of
    its upload where the store kept it (``raw_json``), else the ``inputs``
    columns; the link, its kind, tags, values and explanation are added."""
    columns = [c for c in inputs if c not in ("raw_json", "file_name")]
    stored = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    source = F.coalesce("raw_json", stored) if "raw_json" in inputs else stored
    added = {
        "batch_id": F.col("batch_id"),
        "pos": F.col("pos"),
        "url": enrich.resolved_url(),
        "url_kind": enrich.url_kind(enrich.trimmed_url()),
        "renovation_tags": enrich.renovation_tags(),
        **{c: F.col(c) for c in VALUE_COLUMNS},
        "expert_analysis": enrich.analysis_text(),
    }
    return scored.select(with_members(source, added).alias("document"))


def uploaded_listing_documents(candidate_files: DataFrame, sales: DataFrame) -> DataFrame:
    """Every valid uploaded listing, valued, as a JSON document with all the
    members it came with. ``kept_names`` lists these."""
    inputs = {"arr": "string", "price_eur": "double", "surface_m2": "double", "needs_data": "boolean"}
    valid = ingest.with_validation(ingest.candidate_elements(candidate_files)).where("reject_reason IS NULL")
    elem = F.col("elem")
    listings = valid.select("file_name", "pos", "id", *[ingest.typed_member(elem, n, t).alias(n) for n, t in inputs.items()], F.to_json(elem).alias("element"))
    return scored_listings(listings, sales).select(
        "file_name",
        "pos",
        "id",
        F.array_sort(F.map_keys(members(F.col("element")))).alias("kept_names"),
        "verdict",
        "premium_vs_median_pct",
        with_members(F.col("element"), {c: F.col(c) for c in VALUE_COLUMNS}).alias("document"),
    )
