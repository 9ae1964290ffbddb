"""Drawing documents that resemble a target collection: importance weights over hashed word runs, then Gumbel top-k.

Word runs fall into a fixed number of buckets. A bucket's gain is the logarithm of how much more frequent it is
in the target than in the corpus, and a document's weight the mean gain of its runs. With Gumbel noise from a hash of
the document's id added, the highest scores are a draw without replacement in proportion to the exponentiated weights.

Gains are one array that every task holds. No score is sorted to find who is drawn: counting the stored scores against
ever closer thresholds finds the last one, and only the drawn rows are then ranked, in ranges.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.llm import flat_text
from shelfsync.llm.components import stored
from shelfsync.session import new_work_dir, ship_package

FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Words up to this many bytes are hashed together, longer ones alone.
TABLE_BYTES = 64


@dataclass(frozen=True)
class ResamplingSettings:
    """Runs of up to ``longest_run`` words fall into ``buckets``; ``percent`` of the documents with ``least_words`` are drawn."""

    longest_run: int = 1
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 10
    seed: int = 2024


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a CRC-32 by its distance from the end, and what the length adds."""
    zeros = np.array([zlib.crc32(bytes(n)) for n in range(TABLE_BYTES + 1)], np.uint32)
    added = np.array([[zlib.crc32(bytes([b]) + bytes(k)) for b in range(256)] for k in range(TABLE_BYTES)], np.uint32)
    return added ^ zeros[1:, None], zeros


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every non-empty byte span; spans may overlap."""
    added, zeros = _TABLES
    sizes, out = ends - starts, np.zeros(len(starts), np.uint32)
    short = np.flatnonzero(sizes <= TABLE_BYTES)
    if len(short):
        size = sizes[short]
        first = np.cumsum(size) - size
        left = np.repeat(first + size, size) - np.arange(size.sum()) - 1
        out[short] = np.bitwise_xor.reduceat(added[left, data[np.repeat(ends[short], size) - 1 - left]], first) ^ zeros[size]
    for k in np.flatnonzero(sizes > TABLE_BYTES):
        out[k] = zlib.crc32(data[starts[k]:ends[k]].tobytes())
    return out


_TABLES = _crc_tables()


def run_buckets(texts: pa.Array, settings: ResamplingSettings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every run of words, in row order, and how many words each row has."""
    data, offsets = flat_text.flat(texts)
    starts, ends, borders = flat_text.word_spans(data, offsets, flat_text.NOT_ALPHANUMERIC)
    words, sizes = np.diff(borders), ends - starts
    # Each word is followed by one space, so that a run of words is one span of bytes.
    joined, begins = np.full(sizes.sum() + len(sizes), 32, np.uint8), np.cumsum(sizes + 1) - sizes - 1
    at = np.flatnonzero(~flat_text.NOT_ALPHANUMERIC[data])
    joined[at + np.repeat(begins - starts, sizes)] = FOLDED[data[at]]
    row_of_word = np.repeat(np.arange(len(words)), words)
    rows, found = [], []
    for length in range(1, settings.longest_run + 1):
        whole = np.flatnonzero(row_of_word[:len(row_of_word) - length + 1] == row_of_word[length - 1:])
        rows.append(row_of_word[whole])
        found.append(span_crcs(joined, begins[whole], (begins + sizes)[whole + length - 1]) % np.uint32(settings.buckets))
    row, bucket = np.concatenate(rows), np.concatenate(found).astype(np.int64)
    order = np.argsort(row, kind="stable")
    return row[order], bucket[order], words


def bucket_counts(spark: SparkSession, texts: DataFrame, settings: ResamplingSettings) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    ship_package(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(settings.buckets, np.int64)
        for batch in batches:
            for part in flat_text.slices(batch):
                total += np.bincount(run_buckets(part.column(0), settings)[1], minlength=settings.buckets)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["bucket", "n"])

    out = np.zeros(settings.buckets, np.int64)
    for row in texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's frequency in the target over that in the corpus, floored; one run is added to every bucket."""
    own, other = int(corpus.sum()) + len(corpus), int(target.sum()) + len(corpus)
    return np.array([math.floor(1000 * math.log((int(t) + 1) * own / ((int(s) + 1) * other))) for s, t in zip(corpus, target)], np.int64)


def scored_documents(spark: SparkSession, documents: DataFrame, gains: np.ndarray, settings: ResamplingSettings) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""
    ship_package(spark)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat_text.slices(batch):
                rows, found, words = run_buckets(part.column(1), settings)
                runs = np.bincount(rows, minlength=part.num_rows)
                # Summed as integers: a float sum of a long text's gains could be off.
                ends = np.cumsum(runs)
                total = np.concatenate([[0], np.cumsum(gains[found])])
                weight = (total[ends] - total[ends - runs]) // np.maximum(runs, 1)
                yield pa.record_batch([part.column(0), pa.array(words), pa.array(runs), pa.array(weight)], names=["doc_id", "n_words", "n_features", "weight"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    return (texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
            .withColumn("score", F.col("weight") + noise))


def last_drawn(rows: DataFrame, column: str, wanted: int, probes: int = 15) -> tuple[int, int]:
    """The greatest value v with at least ``wanted`` rows from v on, and how many rows lie above it.

    Each job counts all rows against ``probes`` thresholds and leaves one of the ranges between them.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        cuts = sorted({low + 1 + (high - low - 1) * k // (probes - 1) for k in range(probes)})
        counts = rows.agg(*(F.count_if(F.col(column) >= cut) for cut in cuts)).first()
        reached = [k for k, n in enumerate(counts) if n >= wanted]
        if not reached:
            high, above = cuts[0] - 1, counts[0]
            continue
        low = cuts[reached[-1]]
        if reached[-1] + 1 < len(cuts):
            high, above = cuts[reached[-1] + 1] - 1, counts[reached[-1] + 1]
    return low, above


def resampled_documents(spark: SparkSession, documents: DataFrame, target: DataFrame, settings: ResamplingSettings = ResamplingSettings()) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; rank is null for those not drawn.

    Both tables have a text. The highest scores are drawn, equal ones by smaller doc_id, until ``percent`` of the
    documents with ``least_words`` are. Null texts have no words and weigh 0. Rows without a doc_id have no score and are
    never drawn or counted; of rows with equal doc_id and score, as many are drawn as there is room for.
    """
    work = new_work_dir(spark, "resampling")
    gains = bucket_gains(bucket_counts(spark, documents, settings), bucket_counts(spark, target, settings))
    scores = stored(spark, scored_documents(spark, documents, gains, settings), f"{work}/scores")
    able = scores.where(F.col("doc_id").isNotNull() & (F.col("n_words") >= settings.least_words)).select("doc_id", "score")
    wanted = able.count() * settings.percent // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scores.select(*result, F.lit(None).cast("long").alias("rank"))
    score, above = last_drawn(able, "score", wanted)
    last, _ = last_drawn(able.where(F.col("score") == score).select((-F.col("doc_id")).alias("place")), "place", wanted - above)
    drawn = F.coalesce((F.col("n_words") >= settings.least_words) & ((F.col("score") > score) | ((F.col("score") == score) & (-F.col("doc_id") >= last))), F.lit(False))

    order = [F.col("score").desc(), F.col("doc_id")]
    ranges = scores.where(drawn).repartitionByRange(wanted // 1_000_000 + 1, *order).sortWithinPartitions(*order)
    # An id made of the range's number and the row's place in it; the rows of all ranges before complete the rank.
    placed = stored(spark, ranges.select(*result, F.monotonically_increasing_id().alias("place")), f"{work}/drawn")
    sizes = placed.groupBy(F.shiftright("place", 33).alias("range")).agg(F.count("*").alias("rows"))
    before = sizes.select("range", (F.sum("rows").over(Window.orderBy("range")) - F.col("rows")).alias("before"))
    ranked = placed.withColumn("range", F.shiftright("place", 33)).join(before, "range").withColumn("rank", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    ranked = ranked.select(*result, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return scores.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")).unionByName(ranked)
