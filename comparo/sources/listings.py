"""Readers for listing stores and upload folders kept as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comparo.operators.ingest import array_items

LISTING_SCHEMA = (
    "id string, arr string, arr_name string, price_eur double, surface_m2 double, source string, url string, "
    "title string, neighborhood string, street string, image string, bedrooms int, pieces int, floor int, "
    "elevator boolean, exposure string, year_built int, condition string, condition_signals array<string>, "
    "features array<string>, notes string, dpe_class string, charges_yr_eur double, taxe_fonciere_eur double, "
    "data_quality string, needs_data boolean"
)


def read_listings(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A listing store written as JSON (one array per file with
    ``multi_line``, or JSON Lines), read with the listing schema. ``raw_json``
    keeps each listing whole, members outside the schema included."""
    texts = spark.read.text(path, wholetext=multi_line)
    if multi_line:
        elements = texts.select(F.explode(array_items(F.col("value"))).alias("elem")).select(F.to_json("elem").alias("raw_json"))
    else:
        elements = texts.where("trim(value) != ''").select(F.col("value").alias("raw_json"))
    return elements.select(F.from_json("raw_json", LISTING_SCHEMA).alias("l"), "raw_json").select("l.*", "raw_json")


def read_upload_folder(spark: SparkSession, path: str, batch_of_file=None) -> DataFrame:
    """Upload files read whole, one row per file: file_name, batch_id,
    received_at (the file's modification time) and body. The body is parsed
    later per element, so one malformed element or file never hides the
    rest. ``batch_of_file`` maps the file name to a batch number; by default
    the first run of digits in the name."""
    raw = spark.read.text(path, wholetext=True)
    name = F.col("_metadata.file_name")
    batch = batch_of_file(name) if batch_of_file else F.regexp_extract(name, r"([0-9]+)", 1).try_cast("long")
    return raw.select(
        name.alias("file_name"),
        batch.alias("batch_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )
