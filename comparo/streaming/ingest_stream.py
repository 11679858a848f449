"""Ingest candidate upload files as they arrive, exactly once each.

Each micro-batch holds the upload files that have arrived since the last one,
up to a limit in bytes: many small files share its fixed cost, and a backlog is
worked off in steps of bounded size. Within it, files are ordered by arrival
time (then batch number and name) and labelled with the same closed-form rule
as batch ingest: an element is new when it is valid and its id is neither in
the store nor among valid elements of an earlier file. A file name seen before
is ignored. Files that are not JSON arrays are written to a quarantine table.

Every micro-batch writes its additions, quarantine and seen-file ledger to
folders named by the batch epoch, with overwrite, so a micro-batch re-run
after a stop replaces its own output instead of adding it twice; the stream
checkpoint keeps files from being read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comparo.operators import ingest
from comparo.sources.id_partitions import that_may_hold

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

#: Landed bytes of uploads that one micro-batch takes at most, or else one file.
BYTES_PER_TRIGGER = 32 << 20

ADDED_SCHEMA = (
    "origin string, batch_id long, pos int, id string, arr string, arr_name string, price_eur double, "
    "surface_m2 double, source string, raw_json string, file_name string, received_at timestamp, epoch long"
)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class IngestSink:
    """The ``foreachBatch`` body of the ingest stream."""

    def __init__(self, base_store: DataFrame, out_root: str):
        self.base_store = base_store
        root = out_root.rstrip("/")
        self.added_path = f"{root}/added"
        self.ledger_path = f"{root}/seen_files"
        self.quarantine_path = f"{root}/quarantine"

    def current_ids(self, spark: SparkSession, epoch: int, uploaded: DataFrame) -> DataFrame:
        """Ids that may equal an uploaded one. Of a store in partitions by id, a
        micro-batch reads only those that it touches."""
        added = read_or_empty(spark, self.added_path, ADDED_SCHEMA).where(F.col("epoch") < epoch)
        return that_may_hold(self.base_store, uploaded).select("id").unionByName(added.select("id"))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        seen = read_or_empty(spark, self.ledger_path, "file_name string, epoch long").where(F.col("epoch") < epoch)
        fresh = batch.dropDuplicates(["file_name"]).join(seen.select("file_name"), "file_name", "left_anti")
        fresh = fresh.withColumn("_arrival", F.struct("received_at", "batch_id", "file_name"))
        elements = ingest.candidate_elements(fresh).join(fresh.select("file_name", "_arrival"), "file_name")
        validated = ingest.with_validation(elements)
        labelled = ingest.label_candidates(validated, self.current_ids(spark, epoch, validated.where("reject_reason IS NULL")), order="_arrival")
        rows = labelled.where(F.col("status") == "new").select(
            F.lit("added").alias("origin"),
            "batch_id",
            "pos",
            *[F.try_variant_get(F.col("elem"), f"$.{n}", t).alias(n) for n, t in ingest.ELEMENT_FIELDS],
            F.to_json("elem").alias("raw_json"),
            "file_name",
            "received_at",
        )
        rows.write.mode("overwrite").parquet(f"{self.added_path}/epoch={epoch}")
        ingest.quarantined_files(fresh).write.mode("overwrite").parquet(f"{self.quarantine_path}/epoch={epoch}")
        fresh.select("file_name").write.mode("overwrite").parquet(f"{self.ledger_path}/epoch={epoch}")


def start_ingest_stream(
    spark: SparkSession,
    landing_path: str,
    base_store: DataFrame,
    out_root: str,
    checkpoint_path: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
):
    """Start the stream over upload rows landed as Parquet under
    ``landing_path``; returns the running query. With ``availableNow`` the
    stream processes everything that has arrived and stops."""
    return start_upload_stream(spark, landing_path, IngestSink(base_store, out_root), checkpoint_path, bytes_per_trigger)


def start_upload_stream(spark: SparkSession, landing_path: str, sink: IngestSink, checkpoint_path: str, bytes_per_trigger: int = BYTES_PER_TRIGGER):
    """Hand the upload rows under ``landing_path`` to ``sink`` as they arrive."""
    stream = (
        spark.readStream.schema(CANDIDATE_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(landing_path)
    )
    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def current_store(spark: SparkSession, base_store: DataFrame, out_root: str) -> DataFrame:
    """The store as the stream keeps it: stored rows plus every addition."""
    added = read_or_empty(spark, f"{out_root.rstrip('/')}/added", ADDED_SCHEMA)
    stored = base_store.select(
        F.lit("stored").alias("origin"),
        F.col("batch_id").cast("long").alias("batch_id"),
        F.col("pos").cast("int").alias("pos"),
        "id",
        "arr",
        "price_eur",
        "surface_m2",
    )
    return stored.unionByName(added.select("origin", "batch_id", "pos", "id", "arr", "price_eur", "surface_m2"))
