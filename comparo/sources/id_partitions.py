"""A listing store in partitions by listing id.

Uploads are checked against the ids that are stored. In a store partitioned by
a hash of the id, an upload reads only the partitions its own ids fall in.
Stores without the partition column work as well, and are read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION = "id_partition"
#: Changing this number needs a store written anew.
PARTITIONS = 64


def id_partition() -> Column:
    """The partition of a listing. Rows without an id are never looked up; their
    place in the upload spreads them."""
    own = F.when(F.col("id").isNull(), F.xxhash64("batch_id", "pos")).otherwise(F.xxhash64("id"))
    return F.pmod(own, F.lit(PARTITIONS)).cast("int")


def write_partitioned(listings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write or append listings, each partition's from one task."""
    placed = listings.withColumn(PARTITION, id_partition())
    placed.repartition(PARTITIONS, PARTITION).write.mode(mode).partitionBy(PARTITION).parquet(path)


def that_may_hold(store: DataFrame, listings: DataFrame) -> DataFrame:
    """The part of ``store`` that can hold the ids of ``listings``. The driver
    gets at most ``PARTITIONS`` numbers, and Spark skips all other folders."""
    if PARTITION not in store.columns:
        return store
    keyed = listings.where(F.col("id").isNotNull()).select(F.pmod(F.xxhash64("id"), F.lit(PARTITIONS)).cast("int").alias("p"))
    return store.where(F.col(PARTITION).isin([r.p for r in keyed.distinct().collect()]))
