"""Labelled training rows for document classifiers, and applying a fitted model to a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm import flat_text
from shelfsync.session import ship_package


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number from 0 to folds - 1, from the id's decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def keyed_texts(documents: DataFrame) -> DataFrame:
    """doc_id and text of every document with an id; other columns are never read."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")


def training_rows(documents: DataFrame, labels: DataFrame, label: str, limit: int, folds: int, held_out: int) -> DataFrame:
    """(doc_id, text, label) of at most ``limit`` labelled documents outside the held-out fold.

    The rows with the smallest hashed ids are taken, so the choice is random, stable and the
    same at any cluster size. Null labels are skipped; repeated rows count as often as they stand.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    return keyed_texts(documents).join(F.broadcast(chosen), "doc_id")


def scored(spark: SparkSession, documents: DataFrame, score: Callable[[pa.Array], np.ndarray], folds: int, held_out: int, cut: float) -> DataFrame:
    """doc_id, held_out, score and predicted for every document; ``score`` rates a column of texts.

    The fitted model travels to the tasks inside ``score``.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat_text.slices(batch):
                yield pa.record_batch([part.column(0), pa.array(np.clip(score(part.column(1)), 0.0, 1.0), pa.float64())], names=["doc_id", "score"])

    return (keyed_texts(documents).mapInArrow(run, "doc_id long, score double")
            .select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
                    (F.col("score") >= cut).cast("int").alias("predicted")))
