"""Rule-based document quality: repetition and length limits, and divergence from the language.

Each text's histograms of character classes and of common words are compared with those of all
texts of its language by the Jensen-Shannon distance. Short texts say too little about a
distribution, so each comparison has a least length below which it does not count.
All of it runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.components import stored
from shelfsync.session import new_work_dir

WHITE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class QualityRuleSettings:
    """Limits of the rules.

    ``common_words`` is the number of words that stand for a language. The ``single_words`` most frequent of
    them are compared one by one, the others as a whole, since a short text holds few of each.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    common_words: int = 500
    single_words: int = 12
    class_guard_chars: int = 200
    word_guard_words: int = 100
    most_class_distance: float = 0.27
    most_word_distance: float = 0.39


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def spaced(text: Column) -> Column:
    """The text with a space for every ASCII white space character."""
    for char in WHITE[1:]:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return text


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(spaced(text), " "), "")


def repeated_words(measured: DataFrame) -> DataFrame:
    """Replace ``words`` by n_repeat_words: the words in three-word windows that occur twice or more.

    Windows are compared by 64-bit hashes. Sorting the bare hashes shows which of them repeat; their
    places are then found by looking each window up, or, where many repeat, in a sort with places.
    """
    windows = F.transform(F.slice("words", F.lit(3), F.size("words")), lambda w, k: F.xxhash64(F.get("words", k), F.get("words", k + 1), w))
    again = F.array_distinct(F.filter("ordered", lambda h, k: F.get("ordered", k + 1) == h))
    few = F.filter(F.transform("windows", lambda h, k: F.when(F.array_contains("again", h), k)), lambda k: k.isNotNull())
    placed = F.sort_array(F.transform("windows", lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
    many = let(placed, lambda p: F.sort_array(F.transform(
        F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])), lambda x: x["k"])))
    places = F.when(F.size("again") == 0, F.array().cast("array<int>")).when(F.size("again") <= 32, few).otherwise(many)
    # Each window adds the words that the next one does not cover.
    covered = F.aggregate(F.transform("places", lambda k, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - k, F.lit(3)))),
                          F.lit(0).cast("long"), lambda s, n: s + n)
    return (measured.withColumn("windows", F.when(F.size("words") >= 3, windows).otherwise(F.array().cast("array<bigint>")))
            .withColumn("ordered", F.sort_array("windows")).withColumn("again", again).withColumn("places", places)
            .withColumn("n_repeat_words", covered).drop("words", "windows", "ordered", "again", "places"))


def text_measures(documents: DataFrame) -> DataFrame:
    """doc_id, lang, words and the measures of every text; a null text is an empty one."""
    text = F.col("text")
    without = lambda value, pattern: F.regexp_replace(value, pattern, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    docs = documents.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    read = docs.select("doc_id", "lang", words_of(text).alias("words"), F.length(text).alias("n_chars"), without(text, r"[\p{L}\x20\x09-\x0D]+").alias("other"),
                       F.length(F.replace(spaced(text), F.lit(" "), F.lit(""))).cast("long").alias("word_chars"), (F.length(text) - F.length(without(text, r"\p{Lu}+"))).alias("upper"),
                       let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    other, white = F.length("other"), F.col("n_chars") - F.col("word_chars")
    digits = other - F.length(without(F.col("other"), "[0-9]+"))
    return read.select("doc_id", "lang", "words", "n_chars", F.size("words").cast("long").alias("n_words"), "word_chars", "n_dup_lines",
                       (other - F.length(without(F.col("other"), "[#*$%&|<>]+"))).cast("long").alias("n_symbols"),
                       F.array("upper", F.col("word_chars") - other - F.col("upper"), digits, white, other - digits).cast("array<long>").alias("classes"))


def common_words(documents: DataFrame, count: int) -> DataFrame:
    """lang and common: the most frequent words of all its texts, most frequent first, found by a frequent-items sketch."""
    spoken = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.explode(words_of(F.col("text"))).alias("word"))
    return spoken.groupBy("lang").agg(F.expr(f"approx_top_k(word, {count}, 20000)").alias("top")).select("lang", F.col("top.item").alias("common"))


def js_distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of one length; 0 if either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, n: s + n)
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def distance(n: Column, m: Column) -> Column:
        terms = F.zip_with(counts, reference, lambda a, b: part(a / n, b / m) + part(b / m, a / n))
        return F.when((n > 0) & (m > 0), F.sqrt(F.greatest(F.lit(0.0), total(terms) / 2))).otherwise(0.0)
    return let(total(counts), lambda n: let(total(reference), lambda m: distance(n, m)))


def quality_verdicts(spark: SparkSession, documents: DataFrame, settings: QualityRuleSettings = QualityRuleSettings()) -> DataFrame:
    """One row per document: its measures, base_failed, both distances and kept.

    Texts without a language are compared with each other. Null and empty texts have no words, so
    they fail the least length. Every row is judged, repeated ones too.
    """
    s, work = settings, new_work_dir(spark, "quality-rules")
    top = stored(spark, common_words(documents, s.common_words), f"{work}/common")
    # One hashed set for all languages: looking words up in an array would compare each with hundreds.
    known = [r.key for r in top.select("lang", F.explode("common").alias("word")).select(F.xxhash64("lang", "word").alias("key")).collect()]
    read = text_measures(documents).join(top.select("lang", F.slice("common", 1, s.single_words).alias("common")), "lang", "left")
    each = lambda found: F.transform("common", lambda c: F.size(F.filter(found, lambda w: w == c)).cast("long"))
    others = lambda found, single: F.concat(single, F.array(F.size(found) - F.aggregate(single, F.lit(0).cast("long"), lambda a, n: a + n)))
    spoken = let(F.filter("words", lambda w: F.xxhash64("lang", w).isin(known)), lambda found: let(each(found), lambda single: others(found, single)))
    counted = F.when(F.col("common").isNull(), F.array(F.col("n_words"))).otherwise(spoken)
    rest = F.col("n_words") - F.aggregate("spoken", F.lit(0).cast("long"), lambda a, n: a + n)
    read = read.withColumn("spoken", counted).withColumn("spoken", F.concat("spoken", F.array(rest))).drop("common")
    measured = stored(spark, repeated_words(read), f"{work}/measures")

    sums = lambda name: (measured.select("lang", F.posexplode(name)).groupBy("lang", "pos").agg(F.sum("col").alias("n"))
                         .groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("pos", "n"))), lambda x: x["n"]).alias(f"all_{name}")))
    judged = measured.join(sums("classes"), "lang").join(sums("spoken"), "lang")
    judged = judged.select("doc_id", "lang", "n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           ((F.col("n_words") < s.least_words) | (100 * F.col("n_repeat_words") > s.most_repeated_percent * F.col("n_words"))).alias("base_failed"),
                           js_distance(F.col("classes"), F.col("all_classes")).alias("class_distance"), js_distance(F.col("spoken"), F.col("all_spoken")).alias("word_distance"))
    strange = (((F.col("n_chars") >= s.class_guard_chars) & (F.col("class_distance") > s.most_class_distance))
               | ((F.col("n_words") >= s.word_guard_words) & (F.col("word_distance") > s.most_word_distance)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~strange).drop("lang", "n_chars")
