"""Prepares the documents table for training: each stage reads what the one before it kept.

STAGES lists (name, function); a function takes (spark, docs, tables_dir) and returns the
kept documents with the columns of documents, the last one their places in packed sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from scrapewatch.llm import contamination, line_dedup, near_duplicates, packing, toxicity
from scrapewatch.session import new_run_dir

#: Bytes of documents that a Python worker gets at a time. An executor holds several copies of each
#: worker's batch, which Spark would fill with up to 10,000 documents or 64 MB.
BATCH_BYTES = 4_000_000
#: Words that a worker remembers while packing, few because executors still hold memory of the stages before.
CACHED_WORDS = 250_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with BATCH_BYTES as the session's limit, which stays set, since the result is computed later."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, tables_dir)

    return run


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return toxicity.remove_toxic(spark, docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


@in_small_batches
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated lines; one that consists of nothing else goes."""
    cleaned = line_dedup.remove_repeated_lines(spark, docs)
    return cleaned.where("lines_removed = 0 or trim(text) <> ''").select(docs.columns)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(spark, docs)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.remove_contaminated(spark, docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return packing.pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), cached_words=CACHED_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing each one's result for the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
