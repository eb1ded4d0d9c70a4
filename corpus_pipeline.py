"""The corpus pipeline: from raw documents to tokens, in five stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe.llm import bpe, language, lines, simhash, templates
from rinkframe.session import checkpoint_dir


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Fills in missing languages and drops documents that have none; profiles are learned from the labelled ones."""
    return language.with_language(docs, language.learn_profiles(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes lines out that repeat an earlier one, exactly or nearly; every document stays."""
    return lines.drop_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return templates.drop_leaking(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    return bpe.encode_texts(docs, decoded=True).select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("language identification", identify_languages),
    ("line dedup", dedup_lines),
    ("near-duplicate documents", dedup_documents),
    ("benchmark decontamination", decontaminate),
    ("tokenising", tokenise),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over `documents.parquet`; what each returns is kept in the checkpoint folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
