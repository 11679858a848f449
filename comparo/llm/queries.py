"""The operators with production parameters on the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comparo.functions.staging import new_path
from comparo.llm import quality
from comparo.llm.alignment import align_texts, with_pair_counts
from comparo.llm.bpe import decode_ids, encode_texts
from comparo.llm.decontaminate import benchmark_hits
from comparo.llm.exact_dedup import exact_duplicates
from comparo.llm.lattice_lm import score_texts
from comparo.llm.licenses import PHRASES, TEMPLATES, license_matches
from comparo.llm.line_dedup import drop_boilerplate
from comparo.llm.packing import pack
from comparo.llm.simhash import near_duplicates
from comparo.llm.warc import page_number, read_warc, write_warc
from comparo.llm.wavelet import read_shards, write_shards
from comparo.sources.tables import read_table

#: Id that the tokenizer's users put after every document.
END_ID = 2
#: Documents that score less than this are rejected.
LEAST_QUALITY = 0.3


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> bytes:
    """A vocabulary file, read where the job is started; tasks get its content."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % folds


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items?"""
    return benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where does each piece of a document lie in the training sequences?"""
    return pack(read_table(spark, root, "documents"), tokenizer_file().decode(), END_ID)


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely is each text, by a model that has not seen a seventh of them?"""
    held_out = _fold("doc_id", 7) == 2
    scored = score_texts(read_table(spark, root, "documents"), ~held_out, tokenizer_file("piece_bpe_32k.model"))
    return scored.withColumn("held_out", F.coalesce(held_out, F.lit(True)))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that their site repeats on its pages."""
    return drop_boilerplate(read_table(spark, root, "documents"), dropped="dropped_lines").select("doc_id", "source", "dropped_lines", "text")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies, and of which document that stays?"""
    found = exact_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """The documents' token ids as read back from the shards just written."""
    folder = new_path(spark, "tokens")
    return read_shards(write_shards(read_table(spark, root, "documents"), folder, tokenizer_file().decode(), END_ID))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Which licences do documents name, and where?"""
    found = license_matches(read_table(spark, root, "documents"), PHRASES | TEMPLATES)
    phrases = F.filter("matches", lambda m: m["template"].isin(*PHRASES))
    starts = F.transform(phrases, lambda m: m["first"])

    def labels(matches: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.try_divide("covered", "n_words"), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The pages as read back from the web archives just written."""
    folder = new_path(spark, "warc")
    records = read_warc(write_warc(read_table(spark, root, "pages"), folder, "2024-01-01T00:00:00Z"))
    return records.select(
        page_number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        # Of a response the digest is that of the bytes read, of a revisit the one recorded.
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        page_number(F.col("refers_to")).alias("refers_to"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good is each text, by a classifier that has not seen a fifth of the labels?"""
    docs = read_table(spark, root, "documents")
    held_out = _fold("doc_id", 5) == 0
    weights = quality.fit(docs, read_table(spark, root, "labels"), ~held_out)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), quality.quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are nearly the same, by fingerprints of four-word shingles?"""
    return near_duplicates(read_table(spark, root, "documents"), shingle=4, max_bits=4)


def encoded_and_decoded(spark: SparkSession, root: str) -> DataFrame:
    """What are each text's token ids, and which text do they stand for?"""
    vocabulary = tokenizer_file().decode()
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How do the tokens of two vocabularies overlap in each text, and how usual
    are the pairs?"""
    docs = read_table(spark, root, "documents")
    aligned = align_texts(docs, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
