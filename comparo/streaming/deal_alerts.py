"""Alerts for newly uploaded listings that are priced below comparable sales.

The stream ingests uploads as the ingest stream does and values what each
micro-batch adds to the store. Alerts are written to a folder named by the
micro-batch, with overwrite: one that runs again after a stop replaces its own
alerts, so none is repeated or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comparo.functions.staging import stage
from comparo.operators.scoring import GOOD_VERDICTS, attach_levels, benchmark_levels, with_scores
from comparo.streaming.ingest_stream import ADDED_SCHEMA, BYTES_PER_TRIGGER, IngestSink, read_or_empty, start_upload_stream

ALERT_SCHEMA = (
    "file_name string, pos int, received_at timestamp, id string, arr string, price_eur double, surface_m2 double, "
    "price_per_m2 long, verdict string, premium_vs_median_pct double"
)


class AlertSink(IngestSink):
    """Ingests a micro-batch, then writes the alerts for its additions.
    ``levels`` are the benchmarks that listings are held against."""

    def __init__(self, base_store: DataFrame, levels: DataFrame, out_root: str):
        super().__init__(base_store, out_root)
        self.levels = levels
        self.alerts_path = f"{out_root.rstrip('/')}/alerts"

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        super().__call__(batch, epoch)
        added = batch.sparkSession.read.schema(ADDED_SCHEMA).parquet(f"{self.added_path}/epoch={epoch}")
        scored = with_scores(attach_levels(added.withColumn("needs_data", F.lit(False)), self.levels))
        alerts = scored.where(F.col("verdict").isin(*GOOD_VERDICTS))
        columns = [field.split(" ")[0] for field in ALERT_SCHEMA.split(", ")]
        alerts.select(*columns).write.mode("overwrite").parquet(f"{self.alerts_path}/epoch={epoch}")


def start_alert_stream(
    spark: SparkSession, landing_path: str, base_store: DataFrame, sales: DataFrame, out_root: str, checkpoint_path: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
):
    """Start the stream over upload rows landed under ``landing_path``. The
    benchmarks are computed once, from ``sales``."""
    sink = AlertSink(base_store, stage(benchmark_levels(sales), "alert-benchmarks"), out_root)
    return start_upload_stream(spark, landing_path, sink, checkpoint_path, bytes_per_trigger)


def read_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """All alerts raised so far."""
    return read_or_empty(spark, f"{out_root.rstrip('/')}/alerts", ALERT_SCHEMA).drop("epoch")
