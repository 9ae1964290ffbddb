"""From raw documents to token shards: quality, near-duplicates, benchmark leaks, mixing, encoding.

Every stage takes (spark, docs, root), where root holds the tables ``labels`` and ``benchmark``,
and all but the last return documents with the columns they came with. ``run`` writes each
stage's rows to the shared checkpoint folder, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.llm import decontamination, near_duplicates, quality_classifier, source_mixing, token_shards
from shelfsync.llm.components import stored
from shelfsync.llm.jobs import table, tokenizer_file
from shelfsync.session import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality_classifier.accepted_documents(spark, docs, table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontamination.clean_documents(spark, docs, table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return source_mixing.mixed_documents(spark, docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return token_shards.token_digests(spark, docs, tokenizer_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token shards", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    work, docs = new_work_dir(spark, "corpus-pipeline"), table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(spark, stage(spark, docs, root), f"{work}/stage-{k}")
    return docs
