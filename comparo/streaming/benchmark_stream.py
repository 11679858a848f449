"""Keep district benchmarks current while registry files arrive.

Each micro-batch lands its lines partitioned by district and micro-batch, so
a micro-batch that runs again after a stop replaces its own lines and no
others. A line that is delivered again later counts once, in its latest form;
only files with lines in several micro-batches are searched for such lines.
Benchmarks of the districts the batch touched are then recomputed from all
landed lines of those districts (a sale whose lines came in several files is
cleaned from all of them) and overwrite those districts' partitions of the
benchmark table. Exact quantiles cannot be updated incrementally, so
recomputing per touched district is the unit of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comparo.config import SCORING
from comparo.functions.exprs import district_code_from_file
from comparo.functions.staging import stage
from comparo.operators.cleaning import clean_sales
from comparo.operators.market import district_benchmarks


def latest_lines(landed: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of every landed line in its latest form. A micro-batch
    holds a line once, so lines of files that came in one are taken as they are."""
    batches = landed.groupBy("source_file").agg(F.min("epoch").alias("first"), F.max("epoch").alias("last"))
    # One row per registry file.
    again = F.broadcast(stage(batches.where("first < last").select("source_file"), "files-in-parts"))
    once = landed.join(again, "source_file", "left_anti").select(*columns)
    parts = landed.join(again, "source_file", "left_semi").groupBy("source_file", "row_seq")
    return once.unionByName(parts.agg(F.max_by(F.struct(*columns), "epoch").alias("line")).select("line.*"))


class BenchmarkSink:
    def __init__(self, landed_path: str, benchmarks_path: str):
        self.landed_path = landed_path
        self.benchmarks_path = benchmarks_path

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        lines = batch.withColumn("arr", district_code_from_file("source_file")).withColumn("epoch", F.lit(epoch).cast("long"))
        (
            lines.dropDuplicates(["source_file", "row_seq"])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("arr", "epoch")
            .parquet(self.landed_path)
        )
        # Partition values would otherwise be read back as numbers.
        landed = spark.read.schema(lines.schema).parquet(self.landed_path)
        touched = [r["arr"] for r in landed.where(F.col("epoch") == epoch).select("arr").distinct().collect() if r["arr"] is not None]
        if not touched:
            return
        sales = clean_sales(latest_lines(landed.where(F.col("arr").isin(touched)), batch.columns), SCORING)
        # Quantiles read the prices twice, so the sales are cleaned before.
        bench = district_benchmarks(stage(sales.select("arr", "eur_per_m2"), "touched-sales"))
        # A district that lost its last sale gets an empty row in place of its old one.
        bench = spark.createDataFrame([(arr,) for arr in touched], "arr string").join(bench, "arr", "left")
        (
            bench.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("arr")
            .parquet(self.benchmarks_path)
        )


def start_benchmark_stream(
    spark: SparkSession,
    landing_path: str,
    schema,
    landed_path: str,
    benchmarks_path: str,
    checkpoint_path: str,
    files_per_trigger: int = 4,
):
    """Start the stream over registry lines landed as Parquet files under
    ``landing_path``; returns the running query."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_path)
    return (
        stream.writeStream.foreachBatch(BenchmarkSink(landed_path, benchmarks_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def read_benchmarks(spark: SparkSession, benchmarks_path: str) -> DataFrame:
    schema = "n long, median double, p25 double, p75 double, arr string"
    found = spark.read.schema(schema).parquet(benchmarks_path).where("n IS NOT NULL")
    return found.select("arr", "n", "median", "p25", "p75")
