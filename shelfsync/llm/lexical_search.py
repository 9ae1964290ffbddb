"""Ranked search of a corpus by words, for a set of queries at once, with exact results.

Documents are put in an order in which similar ones are neighbours, and indexed in segments of some thousand.
A segment keeps for each term the documents that hold it, its posting list, cut into blocks of similar documents.
With a block goes a summary: each term's greatest impact on any of its documents. A query's term weights times the
summary are a bound on the scores in the block, and the block is passed over only if that is below the worst
result found so far. So no result is missed, and ties are told apart by doc_id.

The queries are searched in groups of bounded size. A first search over one document in fifty shows scores that results must reach;
the search of all documents starts with them, so that a part of the corpus returns only what can still be a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.llm import flat_text
from shelfsync.llm.components import stored
from shelfsync.session import new_work_dir, ship_package

VECTORS = "doc_id long, likeness int, n long, terms array<int>, times array<long>"


@dataclass(frozen=True)
class SearchSettings:
    """``length_percent`` is how far a document's length counts. The others bound what a task or the driver holds."""

    results: int = 50
    length_percent: int = 50
    block_rows: int = 32
    segment_entries: int = 1_000_000
    part_rows: int = 20_000
    terms_at_once: int = 500_000


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term in the texts, with A-Z as lower case, and each row's offsets into them."""
    data, offsets = flat_text.flat(texts)
    starts, ends, rows = flat_text.word_spans(data, offsets, flat_text.NOT_ALPHANUMERIC)
    return flat_text.span_hashes(data, starts, ends, fold_case=True), rows


def query_terms(spark: SparkSession, queries: DataFrame) -> DataFrame:
    """(item_id, terms) with the distinct term hashes of every query; rows of one item_id are one query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows = word_hashes(batch.column(1))
            found = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(rows[:-1], rows[1:])]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["item_id", "terms"])

    given = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null")
    return given.mapInArrow(run, "item_id long, terms array<long>").groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def term_vectors(spark: SparkSession, documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Length, and place in the vocabulary and frequency of each known term, of every document.

    ``likeness`` has the signs of random projections: documents that share many terms tend to share its leading bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = [((vocabulary >> np.uint64(b)) & np.uint64(1)).astype(np.int64) * 2 - 1 for b in range(24)]
        for batch in batches:
            for part in flat_text.slices(batch):
                hashes, rows = word_hashes(part.column(1))
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == hashes)
                row = np.searchsorted(rows, known, "right") - 1
                entries, times = np.unique(row * len(vocabulary) + place[known], return_counts=True)
                row, term = entries // len(vocabulary), (entries % len(vocabulary)).astype(np.int32)
                likeness = np.zeros(part.num_rows, np.int32)
                for sign in signs:
                    likeness = likeness * 2 + (np.bincount(row, sign[term], part.num_rows) > 0)
                ends = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32))
                yield pa.record_batch([part.column(0), pa.array(likeness.astype(np.int32)), pa.array(np.diff(rows).astype(np.int64)),
                                       pa.ListArray.from_arrays(ends, pa.array(term)), pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int64)))],
                                      names=["doc_id", "likeness", "n", "terms", "times"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    return texts.mapInArrow(run, VECTORS)


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the given non-empty ranges, one range after the other, and where each range begins among them."""
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    return np.repeat(starts - first, sizes) + np.arange(sizes.sum()), first


class Segment:
    """The index of some similar documents: posting lists, cut into blocks with summaries."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, terms: np.ndarray, impacts: np.ndarray, partners, block_rows: int):
        self.ids, self.offsets, self.terms, self.impacts = ids, offsets, terms, impacts
        self.partners, self.block_rows, self.blocks = partners, block_rows, {}
        order = np.argsort(terms, kind="stable")
        self.listed, first = np.unique(terms[order], return_index=True)
        self.rows = (np.searchsorted(offsets, order, "right") - 1)
        self.borders = np.append(first, len(order))
        self.highest = np.maximum.reduceat(impacts[order], first) if len(order) else impacts

    def summaries(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(terms, greatest impacts, first entry of each block) of the k-th posting list, for the terms of queries that use the list."""
        if k not in self.blocks:
            rows = self.rows[self.borders[k]:self.borders[k + 1]]
            at, first = _spans(self.offsets[rows], self.offsets[rows + 1])
            block = np.repeat(np.arange(len(rows)) // self.block_rows, np.diff(np.append(first, len(at))))
            wanted = self.partners(self.listed[k])
            near = np.minimum(np.searchsorted(wanted, self.terms[at]), len(wanted) - 1)
            asked = wanted[near] == self.terms[at]
            key, value = block[asked] * len(wanted) + near[asked], self.impacts[at[asked]]
            order = np.argsort(key, kind="stable")
            key, first = np.unique(key[order], return_index=True)
            self.blocks[k] = (wanted[key % len(wanted)], np.maximum.reduceat(value[order], first), np.searchsorted(key // len(wanted), np.arange(block[-1] + 1)))
        return self.blocks[k]

    def search(self, query: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], floor: int, results: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores, doc_ids) with the segment's results; ``weights`` holds the query's weight of every term."""
        lists = np.searchsorted(self.listed, query)
        lists = lists[self.listed[np.minimum(lists, len(self.listed) - 1)] == query[:len(lists)]] if len(self.listed) else lists[:0]
        most = weights[self.listed[lists]] * self.highest[lists]
        order = np.argsort(-most, kind="stable")
        lists, left = lists[order], np.cumsum(most[order][::-1])[::-1]
        seen, open_weights = np.zeros(len(self.ids), bool), weights.copy()
        for k, most_left in zip(lists, left):
            least = max(floor, best[0][-1] if len(best[0]) == results else 1)
            if most_left < least:
                break  # a document with none of the lists so far cannot reach the results
            terms, greatest, first = self.summaries(k)
            bounds = np.add.reduceat(open_weights[terms] * greatest, first)
            open_weights[self.listed[k]] = 0
            good = np.flatnonzero(bounds >= least) * self.block_rows + self.borders[k]
            if not len(good):
                continue
            rows = self.rows[_spans(good, np.minimum(good + self.block_rows, self.borders[k + 1]))[0]]
            rows = rows[~seen[rows]]
            seen[rows] = True
            if not len(rows):
                continue
            at, first = _spans(self.offsets[rows], self.offsets[rows + 1])
            scores = np.add.reduceat(weights[self.terms[at]] * self.impacts[at], first)
            hits = np.flatnonzero(scores >= least)
            if len(hits):
                scores, ids = np.append(best[0], scores[hits]), np.append(best[1], self.ids[rows[hits]])
                order = np.lexsort((ids, -scores))[:results]
                best = scores[order], ids[order]
        return best


def _segments(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """ids, offsets, terms and impacts of consecutive documents with about ``most`` terms together."""
    for batch in batches:
        ids, m, terms, times = (batch.column(k) for k in range(4))
        offsets = terms.offsets.to_numpy().astype(np.int64)
        at = 0
        while at < len(ids):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            here = slice(offsets[at] - offsets[0], offsets[to] - offsets[0])
            tf = times.flatten().to_numpy()[here]
            length = np.repeat(m.to_numpy()[at:to], np.diff(offsets[at:to + 1]))
            yield ids.to_numpy()[at:to], offsets[at:to + 1] - offsets[at], terms.flatten().to_numpy()[here], 1_000_000_000 * tf // (1000 * tf + 20 * length)
            at = to


def search_vectors(vectors: DataFrame, queries: dict[int, np.ndarray], weights: np.ndarray, floors: dict[int, int], settings: SearchSettings) -> DataFrame:
    """(item_id, doc_id, score): for every query the best documents of each partition of ``vectors`` (doc_id, m, terms, times)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking, known = {}, {}
        for item, terms in queries.items():
            for term in terms.tolist():
                asking.setdefault(term, []).append(item)

        def partners(term: int) -> np.ndarray:
            if term not in known:
                known[term] = reduce(np.union1d, (queries[item] for item in asking[term]))
            return known[term]

        none, own = np.zeros(0, np.int64), np.zeros(len(weights), np.int64)
        best = {item: (none, none) for item in queries}
        for segment in _segments(batches, settings.segment_entries):
            index = Segment(*segment, partners, settings.block_rows)
            for item, terms in queries.items():
                own[terms] = weights[terms]
                best[item] = index.search(terms, own, best[item], floors.get(item, 1), settings.results)
                own[terms] = 0
        for item, (scores, ids) in best.items():
            yield pa.record_batch([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return vectors.mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_documents(spark: SparkSession, documents: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """(item_id, rank, doc_id, score): the best documents for every query, equal scores by doc_id.

    ``documents`` has doc_id and text, ``queries`` item_id and text. A term weighs more the fewer documents hold it, and adds less
    the more often it occurs and the longer the document is. Null texts have no terms; rows without an id are left out;
    a document that stands twice is counted and ranked twice. Queries without a known term have no rows.
    """
    ship_package(spark)
    s, work = settings, new_work_dir(spark, "lexical-search")
    asked = stored(spark, query_terms(spark, queries), f"{work}/queries")
    groups = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // s.terms_at_once + 1
    found = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).where("size(terms) > 0").collect()
        if not rows:
            continue
        hashed = {r.item_id: np.array(r.terms, np.int64).view(np.uint64) for r in rows}
        vocabulary = np.unique(np.concatenate(list(hashed.values())))
        items = {item: np.sort(np.searchsorted(vocabulary, terms)).astype(np.int32) for item, terms in hashed.items()}
        vectors = stored(spark, term_vectors(spark, documents, vocabulary), f"{work}/vectors-{group}")
        n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not n_docs:
            break
        holding = np.zeros(len(vocabulary), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("documents")).collect():
            holding[row.term] = row.documents
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

        length = F.expr(f"{100 - s.length_percent} + ({s.length_percent} * n * {n_docs}L) div {n_terms}L")
        held = vectors.where("size(terms) > 0").select("doc_id", length.alias("m"), "terms", "times", "likeness")
        top = lambda rows: (rows.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")))
                            .where(F.col("rank") <= s.results))
        first = search_vectors(held.where(F.pmod(F.xxhash64("doc_id"), F.lit(50)) == 0).drop("likeness"), items, weights, {}, s)
        floors = {r.item_id: r.score for r in top(first).where(F.col("rank") == s.results).select("item_id", "score").collect()}
        spread = held.repartitionByRange(n_docs // s.part_rows + 1, "likeness", "doc_id").sortWithinPartitions("likeness", "doc_id").drop("likeness")
        best = top(search_vectors(spread, items, weights, floors, s))
        found.append(stored(spark, best.select("item_id", "rank", "doc_id", "score"), f"{work}/best-{group}"))
    return reduce(DataFrame.unionByName, found)
