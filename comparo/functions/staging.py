"""Intermediate results that every executor can reach.

A result that several steps read is written once as a Parquet table in the
folder the cluster names in ``spark.checkpoint.dir``. Like a checkpoint, this
cuts the lineage: an executor lost later costs only a re-read. Parquet also
keeps the files small and tells Spark their size, so it can broadcast a small
side by itself.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors share: the session's
    checkpoint folder, or one inside the warehouse where none is set."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (named or spark.conf.get("spark.sql.warehouse.dir") + "/_staging").rstrip("/")


def new_path(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that nothing uses yet."""
    return f"{shared_folder(spark)}/{label}-{uuid4().hex}"


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to the shared folder and read it back. The files stay
    until the folder is cleared, as those of a checkpoint do."""
    path = new_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows evenly over the session's shuffle partitions: for few
    rows that each stand for much work."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
