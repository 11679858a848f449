"""Readers for landed Parquet tables.

Tables live as ``{root}/{name}.parquet``. Readers select columns by name so a
file with extra or reordered columns still binds correctly, and they turn
NaN doubles into nulls (NaN compares greater than every number in Spark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comparo.functions.exprs import nan_to_null

LOT_COLUMNS = (
    "row_seq",
    "id_mutation",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "adresse_nom_voie",
    "adresse_numero",
    "code_postal",
    "code_commune",
    "source_file",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with NaN doubles read as null."""
    df = spark.read.parquet(table_path(root, name))
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    if not doubles:
        return df
    return df.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def read_lots(spark: SparkSession, root: str) -> DataFrame:
    """Registry lots, one row per line of a yearly district file."""
    df = read_table(spark, root, "lots")
    return df.select(*LOT_COLUMNS)


def read_listing_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_store")
