"""Coverage of the registry download folder: which district-year files are
usable, which are still to fetch, and which listing districts lack data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comparo.config import DISTRICT_CODE_PATTERN, MIN_REGISTRY_FILE_BYTES, REGISTRY_YEARS
from comparo.sources.registry import header_is_complete


def file_status() -> F.Column:
    return (
        F.when(F.col("file_name").isNull(), F.lit("absent"))
        .when(F.col("size_bytes") <= MIN_REGISTRY_FILE_BYTES, F.lit("too_small"))
        .when(~F.coalesce(header_is_complete(F.col("first_line")), F.lit(False)), F.lit("bad_header"))
        .otherwise(F.lit("usable"))
    )


def registry_file_status(files: DataFrame, districts: DataFrame, years=REGISTRY_YEARS) -> DataFrame:
    """One row per configured district and year with the file found for it
    and its status: ``absent``, ``too_small``, ``bad_header`` or ``usable``."""
    grid = districts.select(
        "arr", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year")
    )
    listed = files.select("arr", "year", "file_name", "size_bytes", "first_line")
    joined = grid.join(listed, ["arr", "year"], "left")
    return joined.select(
        "arr", F.col("year").cast("int").alias("year"), "file_name", "size_bytes", file_status().alias("status")
    )


def missing_partitions(files: DataFrame, districts: DataFrame, years=REGISTRY_YEARS) -> DataFrame:
    """District-year pairs with no usable file, and why."""
    st = registry_file_status(files, districts, years)
    return st.where(F.col("status") != "usable").select("arr", "year", F.col("status").alias("reason"))


def uncovered_districts(listings: DataFrame, files: DataFrame, year: int = 2024) -> DataFrame:
    """Listing districts with no usable registry file for ``year``."""
    covered = files.where(F.col("year") == year).withColumn("status", file_status()).where(
        F.col("status") == "usable"
    ).select("arr")
    return listings.select("arr").distinct().join(covered, "arr", "left_anti")


def extend_districts(districts: DataFrame, listings: DataFrame) -> DataFrame:
    """The sorted set of well-formed district codes from the configuration
    and the listings. Codes are ``751`` plus two digits, so the set has at
    most a hundred rows and one ordering window over it is cheap."""
    conf = districts.select("arr").where(F.col("arr").rlike(DISTRICT_CODE_PATTERN)).distinct()
    seen = listings.select("arr").where(F.col("arr").rlike(DISTRICT_CODE_PATTERN)).distinct()
    codes = conf.select("arr", F.lit(True).alias("c")).unionByName(seen.select("arr", F.lit(False).alias("c")))
    merged = codes.groupBy("arr").agg(F.bool_or("c").alias("in_config"))
    return merged.select(
        "arr", F.row_number().over(Window.orderBy("arr")).alias("position"), "in_config"
    )
