"""Corpus jobs over the stored tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapewatch.llm import (
    alignment,
    ann,
    contamination,
    divergence,
    html_text,
    licenses,
    line_dedup,
    near_duplicates,
    packing,
    passages,
    surrogates,
    toxicity,
    urls,
)

#: How much the triangle inequality is relaxed in neighbour searches.
NEIGHBOUR_FACTOR = 1.2
#: Ids of piece_bpe_32k.model.
PIECE_VOCABULARY = 32_000


def _tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return toxicity.document_toxicity(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates.link_documents(spark, _table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that resemble an earlier one."""
    return line_dedup.remove_repeated_lines(spark, _table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_texts(_table(spark, tables_dir, "pages"), urls.url_host(F.col("url")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in packed training sequences."""
    return packing.pack_documents(spark, _table(spark, tables_dir, "documents"), _tokenizer_file())


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the url of every page."""
    return urls.judge_pages(_table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by 20."""
    vectors = _table(spark, tables_dir, "embeddings")
    return ann.nearest(spark, vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20, factor=NEIGHBOUR_FACTOR)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced.

    The key comes from SURROGATE_KEY; without it a key is drawn for this run, so its
    surrogates can't be linked with those of other runs.
    """
    key = os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)
    return surrogates.replace_personal_data(_table(spark, tables_dir, "documents"), key)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contamination.contained_items(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in every document.

    The groups of aligned tokens are given by their SHA-256, '' without tokens.
    """
    aligned = alignment.align_documents(_table(spark, tables_dir, "documents"), _tokenizer_file(), _tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.score_links(spark, aligned.withColumn("groups_sha256", digest).drop("groups"), PIECE_VOCABULARY)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document and the SHA-256 of its text without passages that an earlier one has."""
    kept = passages.remove_repeated_passages(spark, _table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's distance from the others of its language, and the terms typical of it."""
    return divergence.divergence_audit(spark, _table(spark, tables_dir, "documents"))
