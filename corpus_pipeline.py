"""From raw documents to packed training sequences.

Each stage works on what the one before it kept. ``run`` writes the result of
every stage as a table and reads it again, so a stage never repeats earlier
work, and a lost executor costs only the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comparo.functions.staging import stage
from comparo.llm import quality
from comparo.llm.decontaminate import benchmark_hits
from comparo.llm.line_dedup import drop_boilerplate
from comparo.llm.packing import pack
from comparo.llm.queries import END_ID, LEAST_QUALITY, tokenizer_file
from comparo.llm.simhash import near_duplicates
from comparo.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    weights = quality.fit(docs, read_table(spark, sf_dir, "labels"), learn)
    return docs.where(quality.quality_score(F.col("text"), weights) >= LEAST_QUALITY)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that a source repeats on its documents."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row: ids may be missing or repeated."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _without(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """The numbered documents other than ``rows``, without their numbers."""
    return numbered.join(stage(rows.select("_row").distinct(), "dropped"), "_row", "left_anti").drop("_row")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, one
    without an id only if no other has one. Null texts count as empty."""
    docs = _numbered(docs)
    groups = stage(near_duplicates(docs, "_row", shingle=4, max_bits=4).select(F.col("doc_id").alias("_row"), "component_id"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = docs.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return _without(docs, groups.join(kept, "_row", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that contain a benchmark item; null texts contain none."""
    docs = _numbered(docs)
    return _without(docs, benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"), "_row").select(F.col("doc_id").alias("_row")))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay out what is left in training sequences."""
    return pack(docs, tokenizer_file().decode(), END_ID)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_site_boilerplate),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
