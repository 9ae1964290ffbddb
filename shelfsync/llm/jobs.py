"""Corpus jobs over a folder of Parquet tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfsync.llm import (decontamination, importance_resampling, language_id, lexical_search, license_scan, near_duplicates, quality_classifier,
                           quality_rules, source_mixing, token_shards, toxicity, warc_archive)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and keep-or-drop verdict of every document."""
    return quality_rules.quality_verdicts(spark, table(spark, root, "documents"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from compressed shards."""
    return token_shards.token_digests(spark, table(spark, root, "documents"), tokenizer_file())


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-identical documents that each document belongs to, and whether it is kept."""
    return near_duplicates.near_duplicates(spark, table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return quality_classifier.quality_scores(spark, table(spark, root, "documents"), table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix with weighted sources takes."""
    return source_mixing.mixed_sources(spark, table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_scores(spark, table(spark, root, "documents"), table(spark, root, "labels"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, with their places."""
    return decontamination.contaminated_passages(spark, table(spark, root, "documents"), table(spark, root, "benchmark"))


def spoken_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, told from its text."""
    return language_id.document_languages(spark, table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Web pages written to WARC archives, as read back from them."""
    return warc_archive.archived_pages(spark, table(spark, root, "pages"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return lexical_search.ranked_documents(spark, table(spark, root, "documents"), table(spark, root, "benchmark"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn by how much their words resemble the benchmark's."""
    return importance_resampling.resampled_documents(spark, table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or states in full."""
    return license_scan.license_labels(spark, table(spark, root, "documents"))
