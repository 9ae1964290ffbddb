"""Benchmark passages in a corpus: SimHash windows, Hamming blocks and exact shingle similarity.

Each benchmark item is compared with windows of its own length in the documents:

1. Only a window that shares a word shingle with an item can be similar to one, so shared
   shingles show where such windows start; texts without any are left after one pass.
2. Each window gets a 64-bit SimHash fingerprint over its words. Fingerprints are cut into blocks,
   and two fingerprints within the radius differ by at most radius / blocks bits in one of them.
   The items' blocks are stored with all such changes, so an equality join finds every pair
   within the radius.
3. Pairs within the radius are verified on their shingles, each weighted by its occurrences.

All of it runs as built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.components import stored
from shelfsync.llm.quality_rules import let, words_of
from shelfsync.session import new_work_dir


@dataclass(frozen=True)
class DecontaminationSettings:
    """``blocks`` x ``block_bits`` bits of a fingerprint are looked up; ``radius`` bits of 64 may differ.

    Where a text keeps exactly ``percent`` of an item's shingles, about 11 bits differ on average.
    ``short_items_inside`` says whether items of fewer words than a shingle are looked for within
    longer texts, or only as a whole text.
    """

    shingle_words: int = 5
    percent: int = 75
    radius: int = 23
    blocks: int = 6
    block_bits: int = 10
    short_items_inside: bool = True


def word_hashes(text: Column) -> Column:
    """A 64-bit hash per word, in order; letters count as lower case."""
    return F.transform(words_of(F.lower(text)), lambda w: F.xxhash64(w))


def shingles(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words; of fewer words, the one run that there is."""
    runs = F.transform(F.slice(words, F.lit(length), F.size(words)), lambda w, k: F.xxhash64(*(F.get(words, k + i) for i in range(length - 1)), w))
    return F.when(F.size(words) >= length, runs).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))


def fingerprint(words: Column) -> Column:
    """SimHash: bit b is set where most words' hashes have it set."""
    ones = lambda b: F.size(F.filter(words, lambda h: F.getbit(h, b) == 1))
    bit = lambda b: F.when(2 * ones(b) > F.size(words), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda print, b: F.shiftleft(print, 1).bitwiseOR(bit(b)))


def weighted_similarity(left: Column, right: Column) -> Column:
    """Of two shingle arrays with repetitions: the sum of smaller counts over the sum of larger ones, in percent."""
    times = lambda found, h: F.size(F.filter(found, lambda x: x == h))
    common = F.aggregate(F.array_intersect(left, right), F.lit(0), lambda s, h: s + F.least(times(left, h), times(right, h)))
    return let(common, lambda c: 100.0 * c / (F.size(left) + F.size(right) - c))


def contaminated_passages(spark: SparkSession, documents: DataFrame, benchmark: DataFrame,
                          settings: DecontaminationSettings = DecontaminationSettings()) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, first_word, n_words, similarity.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. The row shows the most similar
    window, the first of equal ones, of those that hold a shingle where the item has it; similarity is in percent. An item of fewer words than a shingle
    is found where all its words stand in order. Null and wordless texts match nothing; rows
    without an id are left out; repeated rows give no further rows.
    """
    s, work = settings, new_work_dir(spark, "decontamination")
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where("item_id is not null and size(words) > 0").distinct()
    items = stored(spark, items.select("item_id", F.size("words").alias("n_words"), shingles(F.col("words"), s.shingle_words).alias("shingles"),
                                       fingerprint(F.col("words")).alias("print")), f"{work}/items")
    # Where in which items a shingle stands, as window lengths and offsets.
    marks = stored(spark, items.select("n_words", F.posexplode("shingles").alias("offset", "shingle")).distinct()
                   .groupBy("shingle").agg(F.collect_set(F.struct("n_words", "offset")).alias("places")), f"{work}/marks")

    docs = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    hashed = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    # At most shingle_words - 1 lengths, and most benchmarks have no such item.
    short = [r[0] for r in items.where(F.col("n_words") < s.shingle_words).select("n_words").distinct().collect()] if s.short_items_inside else []
    runs = reduce(DataFrame.union, [hashed.select("doc_id", F.posexplode(shingles(F.col("words"), n)).alias("at", "shingle")) for n in (s.shingle_words, *short)])
    starts = (runs.join(marks, "shingle").select("doc_id", "at", F.explode("places").alias("p"))
              .select("doc_id", F.greatest(F.col("at") - F.col("p.offset"), F.lit(0)).alias("first"), F.col("p.n_words").alias("n_words")))
    starts = stored(spark, starts.distinct(), f"{work}/starts")

    held = stored(spark, starts.select("doc_id").distinct(), f"{work}/held")
    windows = (docs.join(held, "doc_id", "left_semi").select("doc_id", word_hashes(F.col("text")).alias("words"))
               .join(starts.groupBy("doc_id").agg(F.collect_set(F.struct("first", "n_words")).alias("starts")), "doc_id")
               .select("doc_id", F.explode(F.transform("starts", lambda x: F.struct(x["first"].alias("first"), x["n_words"].alias("n_words"),
                       F.slice("words", x["first"] + 1, x["n_words"]).alias("words")))).alias("w")).select("doc_id", "w.*"))
    # Copies of a passage are fingerprinted and verified once.
    windows = stored(spark, windows.withColumn("content", F.xxhash64("words")), f"{work}/windows")
    texts = windows.groupBy("content", "n_words").agg(F.first("words").alias("words"))
    texts = stored(spark, texts.select("content", "n_words", shingles(F.col("words"), s.shingle_words).alias("found"), fingerprint(F.col("words")).alias("own")), f"{work}/texts")

    block = lambda print, k: F.shiftrightunsigned(print, k * s.block_bits).bitwiseAND(F.lit((1 << s.block_bits) - 1))
    blocks = lambda print: F.posexplode(F.array(*(block(F.col(print), k) for k in range(s.blocks)))).alias("block", "value")
    changes = spark.range(1 << s.block_bits).where(F.bit_count("id") <= s.radius // s.blocks).agg(F.collect_list("id").alias("changes"))
    near = (items.select("item_id", "n_words", "print", blocks("print")).join(F.broadcast(changes), F.lit(True))
            .select("item_id", "n_words", "print", "block", F.explode(F.transform("changes", lambda c: c.bitwiseXOR(F.col("value")))).alias("value")))
    pairs = (texts.select("content", "n_words", "own", blocks("own")).join(near, ["n_words", "block", "value"])
             .where(F.bit_count(F.col("own").bitwiseXOR(F.col("print"))) <= s.radius).select("content", "n_words", "item_id").distinct())
    alike = (pairs.join(texts.select("content", "n_words", "found"), ["content", "n_words"]).join(items.select("item_id", "n_words", "shingles"), ["item_id", "n_words"])
             .select("content", "n_words", "item_id", weighted_similarity(F.col("found"), F.col("shingles")).alias("similarity")).where(F.col("similarity") >= s.percent))
    return (windows.select("doc_id", "first", "n_words", "content").join(stored(spark, alike, f"{work}/alike"), ["content", "n_words"]).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("first")).alias("first"), "n_words")).alias("w"))
            .select("doc_id", "item_id", (-F.col("w.first")).alias("first_word"), "w.n_words", "w.similarity"))


def clean_documents(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings = DecontaminationSettings()) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    A few words inside a longer text are no leak: items of fewer words than a shingle count only as a whole text.
    Documents without an id are kept.
    """
    settings = replace(settings, short_items_inside=False)
    work = new_work_dir(spark, "decontamination")
    found = stored(spark, contaminated_passages(spark, documents, benchmark, settings).select("doc_id").distinct(), f"{work}/found")
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
