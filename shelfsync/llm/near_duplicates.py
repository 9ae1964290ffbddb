"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning, exact checks.

Two documents are linked when the Jaccard similarity of their word-shingle sets reaches a
threshold; linked documents form groups, and one document of each group is kept. The steps:

1. Each text becomes its set of hashed shingles and a MinHash signature; documents with the
   same set form a class, and only the class's smallest id goes on.
2. Bands of the signature put documents into buckets. Each member is paired with the smallest ids
   of a few of its buckets, which settles most groups with pairs in proportion to their size.
3. Pairs of one bucket that are still in different groups are compared inside the task that
   holds the bucket; large buckets are split into cells of bounded size first.
4. Each pair's signatures are compared batch by batch. A pair is dropped as soon as the
   posterior probability that it reaches the threshold falls below ``miss``; every survivor is
   verified on its full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.llm import flat_text
from shelfsync.llm.components import connected_components, stored
from shelfsync.session import new_work_dir, ship_package


@dataclass(frozen=True)
class NearDuplicateSettings:
    """A signature has ``hashes`` MinHash values; the first ``bands`` x ``rows`` make the bucket keys.
    At the default threshold a pair shares no bucket with a probability of about one in a million.
    ``miss`` is the posterior probability below which a candidate is dropped. ``cell`` bounds the members compared in one go,
    ``hubs`` the bucket heads that each member is paired with first.
    """

    shingle_words: int = 5
    percent: int = 75
    hashes: int = 500
    bands: int = 50
    rows: int = 5
    miss: float = 1e-4
    batch: int = 50
    cell: int = 1024
    hubs: int = 3


@lru_cache
def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return rng.integers(0, 1 << 31, count, dtype=np.uint32) * 2 + 1, rng.integers(0, 1 << 32, count, dtype=np.uint32)


def minhash(sets: list[np.ndarray], count: int) -> np.ndarray:
    """Signatures of non-empty sets of 64-bit hashes, a row per set."""
    factors, shifts = _permutations(count)
    out = np.empty((len(sets), count), np.uint32)
    sizes = np.array([len(s) for s in sets])
    at = 0
    while at < len(sets):
        to, held = at + 1, sizes[at]
        while to < len(sets) and held + sizes[to] < 50_000:
            held += sizes[to]
            to += 1
        values = (np.concatenate(sets[at:to]) >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate([[0], np.cumsum(sizes[at:to])[:-1]])
        for k in range(count):
            out[at:to, k] = np.minimum.reduceat(values * factors[k] + shifts[k], starts)
        at = to
    return out


@lru_cache
def fewest_matches(percent: int, batch: int, count: int, miss: float) -> tuple[int, ...]:
    """Per signature batch, the matches that a pair needs so far to stay a candidate.

    With a uniform prior, P(similarity >= t | m of n match) is the probability of at most m
    successes in n + 1 trials of chance t. Signatures keep one byte of each value, so t counts
    chance matches in.
    """
    chance = percent / 100 + (1 - percent / 100) / 256
    out = []
    for n in range(batch, count + 1, batch):
        total = 0.0
        for m in range(n + 2):
            total += comb(n + 1, m) * chance ** m * (1 - chance) ** (n + 1 - m)
            if total >= miss:
                out.append(m)
                break
    return tuple(out)


def survivors(left: np.ndarray, right: np.ndarray, needed: tuple[int, ...], batch: int) -> np.ndarray:
    """Indices of the signature pairs that no batch rules out; ``left`` may be a single row."""
    alive = np.arange(len(right))
    matches = np.zeros(len(right), np.int32)
    for k, least in enumerate(needed):
        part = slice(k * batch, (k + 1) * batch)
        a = left[part] if left.ndim == 1 else left[alive, part]
        matches = matches + (a == right[alive, part]).sum(axis=1, dtype=np.int32)
        keep = matches >= least
        alive, matches = alive[keep], matches[keep]
        if not len(alive):
            break
    return alive


def _signatures(s: NearDuplicateSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat_text.slices(batch):
                sets = flat_text.shingle_sets(part.column(1), s.shingle_words)
                filled = [k for k, found in enumerate(sets) if len(found)]
                mins = minhash([sets[k] for k in filled], s.hashes)
                keys = flat_text.run_hashes(mins[:, :s.bands * s.rows].astype(np.uint64).ravel(), s.rows)[::s.rows] if filled else np.zeros(0, np.uint64)
                keys = (keys >> np.uint64(32)).astype(np.uint32).reshape(-1, s.bands)
                low = (mins >> np.uint32(11)).astype(np.uint8)
                prints: list = [None] * len(sets)
                band_keys, marks = list(prints), list(prints)
                for row, k in enumerate(filled):
                    both = np.array([sets[k].sum(), flat_text.mix(sets[k]).sum()], np.uint64)
                    prints[k], band_keys[k], marks[k] = both.tobytes(), keys[row].tobytes(), low[row].tobytes()
                yield pa.record_batch([part.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array(prints, pa.binary()),
                                       pa.array(band_keys, pa.binary()), pa.array(marks, pa.binary())],
                                      names=["doc_id", "n_shingles", "set_hash", "band_keys", "signature"])
    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat_text.slices(batch):
                sets = [x.view(np.int64) for x in flat_text.shingle_sets(part.column(1), shingle_words)]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(sets))], names=["doc_id", "shingles"])
    return run


def _prune(s: NearDuplicateSettings):
    """Rows (a, b, left, right): keep those whose signatures survive."""
    needed = fewest_matches(s.percent, s.batch, s.hashes, s.miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for k in (2, 3))
                yield batch.select(["a", "b"]).take(pa.array(survivors(left, right, needed, s.batch)))
    return run


def _cell_pairs(s: NearDuplicateSettings):
    """Rows (bucket, cell, id, component_id, band_keys, signature), sorted by bucket and cell:
    the surviving pairs of each cell that lie in different components.

    A pair that shares several buckets is compared in the one of its lowest common band.
    """
    needed = fewest_matches(s.percent, s.batch, s.hashes, s.miss)

    def pairs(band: int, ids, groups, keys, marks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for k in range(len(ids) - 1):
            rest = k + 1 + np.flatnonzero(groups[k + 1:] != groups[k])
            if band and len(rest):
                rest = rest[~(keys[rest, :band] == keys[k, :band]).any(axis=1)]
            if len(rest) and len(found := rest[survivors(marks[k], marks[rest], needed, s.batch)]):
                yield np.full(len(found), ids[k]), ids[found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def done(table: pa.Table) -> Iterator[pa.RecordBatch]:
            if not table.num_rows:
                return
            bucket, cell, ids, groups = (table.column(k).to_numpy() for k in range(4))
            keys = np.frombuffer(b"".join(table.column(4).to_pylist()), np.uint32).reshape(len(ids), -1)
            marks = np.frombuffer(b"".join(table.column(5).to_pylist()), np.uint8).reshape(len(ids), -1)
            cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (cell[1:] != cell[:-1])) + 1
            found = [pair for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)])
                     for pair in pairs(int(bucket[a]) >> 32, ids[a:b], groups[a:b], keys[a:b], marks[a:b])]
            if found:
                yield pa.record_batch([np.concatenate([x[k] for x in found]) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            bucket, cell = held.column(0).to_numpy(), held.column(1).to_numpy()
            if len(bucket):
                last = int(np.flatnonzero((bucket != bucket[-1]) | (cell != cell[-1]))[-1]) + 1 if bucket[0] != bucket[-1] or cell[0] != cell[-1] else 0
                yield from done(held.slice(0, last))
                held = held.slice(last)
        if held is not None:
            yield from done(held)
    return run


def _verified(spark: SparkSession, docs: DataFrame, pairs: DataFrame, s: NearDuplicateSettings, work: str) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    pairs = stored(spark, pairs.distinct(), f"{work}/pairs")
    ends = stored(spark, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), f"{work}/ends")
    sets = docs.join(ends, "doc_id", "left_semi").mapInArrow(_sets(s.shingle_words), "doc_id long, shingles array<long>")
    sets = stored(spark, sets, f"{work}/sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), F.size(F.array_intersect("x", "y")).alias("common")))
    return stored(spark, both.where(100 * F.col("common") >= s.percent * (F.col("n") + F.col("m") - F.col("common"))).select("a", "b"),
                  f"{work}/links")


def near_duplicates(spark: SparkSession, documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest linked id) and kept.

    Letters A-Z are compared in lower case. A null text or one without words has no shingles,
    is linked with nothing and kept. Rows that repeat a doc_id count as versions of one document,
    linked where any version is; n_shingles is the largest. Rows without a doc_id are left out.
    Only doc_id and text are read, so further columns do no harm.
    """
    ship_package(spark)
    s, work = settings, new_work_dir(spark, "near-duplicates")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    signed = stored(spark, docs.mapInArrow(_signatures(s), "doc_id long, n_shingles long, set_hash binary, band_keys binary, signature binary"), f"{work}/signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("id"))
    classes = stored(spark, classes, f"{work}/classes")
    heads = stored(spark, signed.join(classes.select(F.col("id").alias("doc_id"), "set_hash"), ["doc_id", "set_hash"], "left_semi")
                   .select(F.col("doc_id").alias("id"), "band_keys", "signature"), f"{work}/heads")

    digits = F.hex("band_keys")
    bucket = F.transform(F.sequence(F.lit(0), F.lit(s.bands - 1)), lambda k: F.shiftleft(k.cast("long"), 32) + F.conv(digits.substr(8 * k + 1, F.lit(8)), 16, 10).cast("long"))
    placed = heads.select("id", F.explode(bucket).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = stored(spark, placed.join(shared, "bucket"), f"{work}/members")

    # The hubs that share most buckets with a document are most like it; there are at most as many as bands.
    shares = members.where("id <> hub").groupBy("id", "hub").count()
    likely = F.slice(F.sort_array(F.collect_list(F.struct("count", (-F.col("hub")).alias("hub"))), asc=False), 1, s.hubs)
    pairs = shares.groupBy("id").agg(likely.alias("hubs")).select(F.explode("hubs.hub").alias("a"), F.col("id").alias("b")).withColumn("a", -F.col("a"))
    pairs = (pairs.join(heads.select(F.col("id").alias("a"), F.col("signature").alias("left")), "a")
             .join(heads.select(F.col("id").alias("b"), F.col("signature").alias("right")), "b").select("a", "b", "left", "right")
             .mapInArrow(_prune(s), "a long, b long"))
    links = _verified(spark, docs, pairs, s, f"{work}/hub")
    groups = stored(spark, connected_components(spark, links, f"{work}/hub/components"), f"{work}/hub/groups")

    grouped = members.join(groups, "id", "left").select("id", "bucket", "members", F.coalesce("component_id", "id").alias("component_id"))
    mixed = grouped.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low <> high").select("bucket")
    blocks = F.ceil(F.col("members") / s.cell).cast("long")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cells = (grouped.join(mixed, "bucket").withColumn("blocks", blocks)
             .select("bucket", "id", "component_id", "blocks", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("bucket", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("cell"), "id", "component_id")
             .join(heads, "id").select("bucket", "cell", "id", "component_id", "band_keys", "signature")
             .repartition("bucket", "cell").sortWithinPartitions("bucket", "cell", "id"))
    more = _verified(spark, docs, cells.mapInArrow(_cell_pairs(s), "a long, b long"), s, f"{work}/rest")
    groups = connected_components(spark, links.union(more), f"{work}/components")

    classes = classes.join(groups, "id", "left").select("set_hash", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_hash").join(classes, ["set_hash", "n_shingles"], "left")
            .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.coalesce(F.min("component_id"), F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_duplicates(spark: SparkSession, documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """One document of each group, with the columns of ``documents``.

    Of rows that repeat a doc_id the one with the least text stays; rows without a doc_id all stay.
    """
    work = new_work_dir(spark, "near-duplicates")
    dropped = stored(spark, near_duplicates(spark, documents, settings).where("not kept").select("doc_id"), f"{work}/dropped")
    again = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").join(dropped, "doc_id", "left_anti")
    again = stored(spark, again, f"{work}/repeated")
    single = documents.join(dropped.union(again), "doc_id", "left_anti")
    first = Window.partitionBy("doc_id").orderBy("text")
    whole = documents.join(again, "doc_id", "left_semi").select("doc_id", "text", F.struct("*").alias("document"))
    kept = whole.withColumn("rank", F.row_number().over(first)).where("rank = 1").select("document.*")
    return single.select(documents.columns).unionByName(kept)
