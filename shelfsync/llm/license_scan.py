"""Licences that documents state: by phrases that name one, and by an exact set-similarity join with licence notices.

A document is a list of text blocks, parted by blank lines. A block holds a notice where at least
``percent`` of the notice's distinct five-word shingles occur in it. Pairs are found by joining on few shingles:

* All shingles have one global order, rare ones first. If a block holds n - p + 1 of a notice's n shingles,
  the first p of the notice contain one of them, so only these are joined (prefix filter).
* A block with fewer shingles of any notice than the notice needs cannot hold it (length filter).
* The places of the first common shingle, in the notice and in the block, bound how many can follow (positional filter).

What passes is counted in full. Blocks with the same shingles are compared once. Only texts with a word that no copy of a
notice can lack are cut into shingles at all. All of it runs as built-in column functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.llm.components import stored
from shelfsync.llm.decontamination import shingles
from shelfsync.llm.license_texts import NOTICES, PHRASES
from shelfsync.llm.quality_rules import let
from shelfsync.session import new_work_dir

#: Between words, which are runs of ASCII letters, digits and all characters beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """The words of a text in order, with A-Z as lower case."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), GAP), "")


def phrase_places(words: Column, phrase: list[str]) -> Column:
    """Places, from 0, at which the phrase's words stand one after the other."""
    here = lambda k: [F.get(words, k + i) == word for i, word in enumerate(phrase[1:], 1)]
    first = F.filter(F.transform(words, lambda w, k: F.when(w == phrase[0], k)), lambda k: k.isNotNull())
    return F.filter(first, lambda k: F.coalesce(F.forall(F.array(F.lit(True), *here(k)), lambda same: same), F.lit(False)))


def telling_words(notices: Iterable[tuple[str, str]], length: int, percent: int) -> set[str]:
    """Words of which every text with ``percent`` of a notice's shingles has one: too many shingles contain them."""
    chosen = set()
    for _, notice in notices:
        words = [w.lower() for w in re.findall(WORD, notice)]
        runs = {tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
        spare = len(runs) - -(-len(runs) * percent // 100)
        while len(runs) > 0 and spare >= 0:
            word = max({w for run in runs for w in run}, key=lambda w: (len(w) > 5, sum(w in run for run in runs), w))
            spare -= sum(word in run for run in runs)
            runs = {run for run in runs if word not in run}
            chosen.add(word)
    return chosen


def _notice_shingles(spark: SparkSession, notices: Iterable[tuple[str, str]], length: int) -> DataFrame:
    """(notice, label, shingle) of every notice with at least one word."""
    rows = spark.createDataFrame([(k, label, text) for k, (label, text) in enumerate(notices)], "notice int, label string, text string")
    return rows.select("notice", "label", F.explode(F.array_distinct(word_shingles(plain_words(F.col("text")), length))).alias("shingle"))


def word_shingles(words: Column, length: int) -> Column:
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: shingles(hashes, length))


def blocks_with_notices(blocks: DataFrame, notices: DataFrame, percent: int) -> DataFrame:
    """(content, label, containment) of every block that holds at least ``percent`` of a notice.

    ``blocks`` has content, shingles (distinct ones) and times (how many blocks are alike);
    ``notices`` has notice, label and shingle. Shingles that no notice has may be left out of ``blocks``.
    """
    held = blocks.select("content", "times", F.explode("shingles").alias("shingle"))
    seen = held.groupBy("shingle").agg(F.sum("times").alias("seen"))
    rare_first = [F.coalesce("seen", F.lit(0)), F.col("shingle")]
    in_notice = Window.partitionBy("notice")
    ordered = (notices.join(seen, "shingle", "left").withColumn("at", F.row_number().over(in_notice.orderBy(*rare_first)))
               .withColumn("size", F.count("*").over(in_notice)).withColumn("needed", F.ceil(F.col("size") * percent / 100)))
    in_block = Window.partitionBy("content")
    placed = (held.join(seen, "shingle").withColumn("place", F.row_number().over(in_block.orderBy(*rare_first)))
              .withColumn("found", F.count("*").over(in_block)).select("content", "shingle", "place", "found"))
    prefix = ordered.where("at <= size - needed + 1")
    begun = (placed.join(prefix, "shingle").where("found >= needed").groupBy("content", "notice")
             .agg(F.min("at").alias("at"), F.min("place").alias("place"), F.first("found").alias("found"), F.first("size").alias("size"), F.first("needed").alias("needed")))
    likely = begun.where("1 + least(size - at, found - place) >= needed").select("content", "notice")
    shared = likely.join(placed, "content").join(ordered, ["notice", "shingle"]).groupBy("content", "notice", "label", "size", "needed").agg(F.count("*").alias("shared"))
    return shared.where("shared >= needed").select("content", "label", (F.col("shared") / F.col("size")).alias("containment"))


def license_labels(spark: SparkSession, documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                   shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score of every document.

    n_base counts the places of phrases, the first and last of which start at first_word and last_word.
    labels adds to base_labels what the notices give. score is 1 where a phrase stands, otherwise the largest
    share of a notice that a block holds, or 0. Null texts are empty; every row is judged, rows that repeat
    or lack an id too. ``notices`` are a list of licences, some thousand words in all: their shingles are part of the plan.
    """
    work = new_work_dir(spark, "license-scan")
    known = stored(spark, _notice_shingles(spark, notices, shingle_words), f"{work}/notices")
    listed = [r.shingle for r in known.select("shingle").distinct().collect()]
    alike = lambda words: F.array_sort(F.array_distinct(F.filter(word_shingles(words, shingle_words), lambda h: h.isin(listed))))

    # Words anywhere in the text tell cheaply which texts need a closer look; most need none.
    has = lambda word: F.lower("text").contains(word)
    named = reduce(or_, (reduce(and_, map(has, phrase.split(" "))) for phrase in phrases), F.lit(False))
    likely = reduce(or_, map(has, sorted(telling_words(notices, shingle_words, percent))), F.lit(False))
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    read = texts.select("doc_id", "text", named.alias("named"), likely.alias("likely"))
    places = lambda words: F.array(*(F.struct(F.lit(label).alias("label"), phrase_places(words, phrase.split(" ")).alias("at")) for phrase, label in phrases.items()))
    blocks = F.transform(F.split("text", r"\n[ \t\r]*\n"), lambda block: let(plain_words(block), alike))
    scanned = read.select("doc_id", F.size(F.array_remove(F.split("text", GAP), "")).cast("long").alias("n_words"),
                          F.when(F.col("named"), F.filter(let(plain_words(F.col("text")), places), lambda p: F.size(p["at"]) > 0)).alias("places"),
                          F.when(F.col("likely"), F.filter(blocks, lambda found: F.size(found) > 0)).alias("blocks"))
    scanned = stored(spark, scanned.withColumn("row", F.monotonically_increasing_id()), f"{work}/scanned")

    found = scanned.select("row", F.explode("blocks").alias("shingles")).withColumn("content", F.xxhash64("shingles"))
    blocks = found.groupBy("content").agg(F.first("shingles").alias("shingles"), F.count("*").alias("times"))
    matches = stored(spark, blocks_with_notices(blocks, known, percent), f"{work}/matches")
    by_row = found.select("row", "content").join(matches, "content").groupBy("row").agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))

    base = F.coalesce(F.transform("places", lambda p: p["label"]), F.array().cast("array<string>"))
    at = F.coalesce(F.flatten(F.transform("places", lambda p: p["at"])), F.array().cast("array<int>"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.join(by_row, "row", "left").select(
        "doc_id", "n_words", F.size(at).cast("long").alias("n_base"), F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
