"""Runnable corpus jobs of (spark, source_dir) over `documents`, `benchmark` and `embeddings`.

Each returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe.llm import (
    bpe, clustering, credentials, language, lines, neighbours, passages, resampling, sharding, simhash, suffixes, templates,
)

# Documents whose doc_id checksum leaves remainder 0 test the language profiles; the others teach them.
HELD_OUT_PARTS = 5
BASE_SECRETS = ("assign", "access", "hex")


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that repeat, exactly or nearly, an earlier one: how many, and their numbers."""
    docs = read_documents(spark, source_dir)
    lost = lines.repeated_lines(docs).toDF("_id", "_digest", "removed_lines")
    own = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
                      F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))
    return own.join(lost, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"), "removed_lines"
    )


def token_round_trip(spark: SparkSession, source_dir: str, rank_file: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of what they decode to."""
    return bpe.encode_texts(read_documents(spark, source_dir), rank_file, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash of each document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_components(read_documents(spark, source_dir), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of each document, of 16 with nearly equal bytes, and its place there."""
    return sharding.assign_shards(read_documents(spark, source_dir), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, by profiles learned from four fifths of them."""
    docs = read_documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PARTS == 0
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_string_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that stand elsewhere too."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return suffixes.remove_repeated_strings(read_documents(spark, source_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each benchmark item that a document holds, also with exchanged names or numbers."""
    return templates.find_leaks(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of passwords, keys and tokens in each document."""
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return credentials.find_secrets(read_documents(spark, source_dir)).select(
        "doc_id", *map(count, BASE_SECRETS),
        F.sha2(credentials.spans_text(F.col("spans"), BASE_SECRETS), 256).alias("base_sha256"),
        credentials.spans_text(F.col("spans")).alias("spans"),
    )


def passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with passages that stand in an earlier place too, with those passages' places."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return passages.repeated_passages(read_documents(spark, source_dir)).select(
        "doc_id", F.size("spans").cast("long").alias("n_removed"), length.alias("removed_chars"), "spans"
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest other vectors of each one whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 100 == 0, count=10)


def benchmark_like_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return resampling.draw_like_target(read_documents(spark, source_dir), benchmark, percent=10, least_words=20)


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of each vector, of 16 found in three rounds."""
    return clustering.centroid_clusters(spark.read.parquet(f"{source_dir}/embeddings.parquet"), clusters=16, rounds=3)
