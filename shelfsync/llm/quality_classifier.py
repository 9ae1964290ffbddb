"""Document quality: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfsync.llm import boosted_trees, flat_text
from shelfsync.llm.labelled import scored, training_rows
from shelfsync.session import ship_package

#: Byte classes that are counted; every other ASCII byte is one class more, bytes of non-ASCII
#: characters another.
BYTE_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "!", "?",
                ";:'\"()-", "|", "#*$%&<>=+~^@_\\/", "{}[]")
_CLASS = np.full(256, len(BYTE_CLASSES), np.int64)
_CLASS[128:] = len(BYTE_CLASSES) + 1
for _k, _chars in enumerate(BYTE_CLASSES):
    _CLASS[list(_chars.encode())] = _k


def _distinct(values: np.ndarray, rows: np.ndarray, length: int) -> np.ndarray:
    """Per row the share of distinct runs of ``length`` words (1 where there are none)."""
    runs = flat_text.run_hashes(values, length) if length > 1 else values
    out = np.ones(len(rows) - 1)
    for k, (a, b) in enumerate(zip(rows[:-1].tolist(), (rows[1:] - length + 1).tolist())):
        if b > a:
            found = np.sort(runs[a:b])
            out[k] = (1 + np.count_nonzero(found[1:] != found[:-1])) / (b - a)
    return out


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers per text: shares of byte classes, word and line shape, repetition."""
    data, offsets = flat_text.flat(texts)
    count, kinds = len(offsets) - 1, len(BYTE_CLASSES) + 2
    sizes = np.diff(offsets)
    by_class = np.bincount(np.repeat(np.arange(count) * kinds, sizes) + _CLASS[data], minlength=count * kinds).reshape(count, kinds)
    starts, ends, rows = flat_text.word_spans(data, offsets)
    words = np.diff(rows)
    lengths = np.concatenate([[0], np.cumsum(ends - starts)])[rows]
    letters = np.concatenate([[0], np.cumsum(_CLASS[data[ends - 1]] <= 1)])[rows] if len(ends) else np.zeros(count + 1)
    hashes = flat_text.span_hashes(data, starts, ends, fold_case=True)
    some, lines = np.maximum(words, 1), by_class[:, 4] + 1
    return np.column_stack([by_class / np.maximum(sizes, 1)[:, None], np.log1p(sizes), np.log1p(words), np.diff(lengths) / some,
                            np.diff(letters) / some, np.log1p(sizes / lines), _distinct(hashes, rows, 1), _distinct(hashes, rows, 3)])


def fit_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame, limit: int = 20_000, folds: int = 4,
                held_out: int = 2) -> boosted_trees.BoostedTrees:
    """Fit on at most ``limit`` labelled documents (``labels``: doc_id, quality), outside the held-out fold."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat_text.slices(batch):
                rows = np.ascontiguousarray(statistics(part.column(1)))
                yield pa.record_batch([part.column(0), part.column(2), pa.array([x.tobytes() for x in rows], pa.binary())],
                                      names=["doc_id", "label", "row"])

    found = (training_rows(documents, labels, "quality", limit, folds, held_out)
             .mapInArrow(run, "doc_id long, label int, row binary").toPandas().sort_values(["doc_id", "label", "row"]))
    width = statistics(pa.array([""])).shape[1]
    rows = np.frombuffer(b"".join(found["row"]), np.float64).reshape(-1, width)
    return boosted_trees.fit(rows, found["label"].to_numpy(np.float64))


def quality_scores(spark: SparkSession, documents: DataFrame, labels: DataFrame, cut: float = 0.7, limit: int = 20_000,
                   folds: int = 4, held_out: int = 2) -> DataFrame:
    """doc_id, held_out, score (higher: better) and predicted (1 if score >= ``cut``) of every document.

    Null and empty texts get the score of an empty text; rows without a doc_id are left out and
    repeated rows are scored each. Without labelled rows every score is 0.5.
    """
    model = fit_quality(spark, documents, labels, limit, folds, held_out)
    return scored(spark, documents, lambda texts: model.probability(statistics(texts)), folds, held_out, cut)


def accepted_documents(spark: SparkSession, documents: DataFrame, labels: DataFrame, cut: float = 0.7, limit: int = 20_000,
                       folds: int = 4, held_out: int = 2) -> DataFrame:
    """The rows of ``documents`` with a score of at least ``cut``, with all their columns.

    Without labelled documents nothing is known about quality, and all rows stay.
    """
    model = fit_quality(spark, documents, labels, limit, folds, held_out)
    if not len(model.feature) and model.base == 0:
        return documents

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat_text.slices(batch):
                good = model.probability(statistics(part.column(part.schema.get_field_index("text")))) >= cut
                yield part.filter(pa.array(good))

    return documents.mapInArrow(run, documents.schema)
