"""Sinks: the cleaned sales table, report tables, the scored-listing export
and appends to the listing store.

Library code writes only to paths it is given and never deletes a path it
did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comparo.sources.id_partitions import write_partitioned


def write_sales(sales: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write sales oldest first, undated last, ties by district then sale id.
    A global sort range-partitions the rows, so the part files are in order."""
    ordered = sales.orderBy(F.col("date_mutation").asc_nulls_last(), "arr", "id_mutation")
    writer = ordered.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Overwrite a result table as CSV with a header. Texts keep their outer
    spaces, quotes and line breaks; ``read_report`` reads them back."""
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(header=True, escape='"', **spaces).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report, all columns as text. A null value that no text equals
    keeps empty texts apart from missing ones."""
    return spark.read.options(header=True, escape='"', multiLine=True, nullValue="\0").csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table (for example a quarantine of dropped sales) as Parquet."""
    df.write.mode(mode).parquet(path)


def export_scored(documents: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write scored listings as JSON Lines keeping null fields and accents,
    and the one-row run manifest beside them."""
    base = path.rstrip("/")
    documents.write.mode("overwrite").option("ignoreNullFields", False).json(f"{base}/listings")
    manifest.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(f"{base}/manifest")


def write_documents(documents: DataFrame, path: str) -> None:
    """Overwrite a folder with the ``document`` texts as JSON Lines."""
    documents.select("document").write.mode("overwrite").text(path)


def append_listings(delta: DataFrame, store_path: str, staging_root: str, dry_run: bool = False, partitioned: bool = False) -> int:
    """Append accepted listings to the store and return how many were added.

    The delta is computed against the store it is appended to, so it is
    first written to a fresh staging folder: re-evaluating it after the
    append would find nothing new. A dry run or an empty delta writes nothing
    to the store. ``partitioned`` is for a store in partitions by id."""
    if dry_run:
        return int(delta.count())
    staged_path = f"{staging_root.rstrip('/')}/delta-{uuid.uuid4().hex}"
    delta.write.mode("errorifexists").parquet(staged_path)
    staged = delta.sparkSession.read.parquet(staged_path)
    n = staged.count()
    if n and partitioned:
        write_partitioned(staged, store_path, mode="append")
    elif n:
        staged.write.mode("append").parquet(store_path)
    return int(n)
