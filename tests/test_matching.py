"""Matching of product names and products, against plain-Python versions over made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from shelfsync.functions.text import trigrams
from shelfsync.operators import matching


def _grams(s):
    return {s[i:i + 3] for i in range(len(s) - 2)}


@pytest.fixture(scope="module")
def names():
    """Many names made up of few words, with near copies, long and very short ones."""
    rng = random.Random(7)
    words = ["backpack", "shampoo", "noodles", "charger", "granola", "vitamin", "cooker", "wipes", "baby", "th\u00e9", "500g", "1l", "xl", "\u6709\u673a\u7eff\u8336"]
    found = {" ".join(rng.choice(words) for _ in range(rng.choice([1, 3, 4, 5, 20]))) for _ in range(500)} | {"ab", "abc", "abcd", "aaaaaaa"}
    for name in rng.sample(sorted(found), 150):
        at = rng.randrange(len(name))
        found.add((name[:at] + rng.choice(["", "x", "-"]) + name[at + 1:]).strip() or "x")
    return sorted(found)


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.8, 0.95, 1.0])
def test_all_similar_names_are_found(spark, names, threshold):
    sets = [(name, _grams(name)) for name in names]
    want = {(a, b): len(x & y) / len(x | y) for a, x in sets for b, y in sets if a < b and x and y and len(x & y) >= threshold * len(x | y) - 1e-9}
    got = {(r.key_a, r.key_b): r.similarity for r in matching.similar_name_keys(spark.createDataFrame([(n,) for n in names], "name_key string"), threshold).collect()}
    assert want and got == pytest.approx(want)


def test_few_names_are_compared_where_few_words_make_up_many(spark):
    words = ["backpack", "shampoo", "noodles", "charger", "granola", "vitamin", "cooker", "blanket"]
    names = [(" ".join((a, b, c, d)),) for a in words for b in words for c in words for d in words if len({a, b, c, d}) == 4]
    sets = spark.createDataFrame(names, "name_key string").select("name_key", trigrams("name_key").alias("grams")).withColumn("n", F.size("grams").cast("long"))
    # The same words in another order are similar: 24 orders of 70 choices make 19,320 pairs, out of 1.4 million.
    compared = matching._sharing_most_of_a_group(sets, 4, 5).select("a.name_key", "b.name_key").distinct().count()
    assert compared < 30_000


def test_a_long_chain_of_matches_takes_few_rounds(spark):
    # Each product shares its barcode with the next one or the one before, and its name with the other.
    rows = [(f"{k:03d}", "shop", f"code {k // 2}", f"name {(k + 1) // 2}") for k in range(100)] + [("alone", "shop", "other code", "other name"), ("bare", "shop", " ", None)]
    catalog = spark.createDataFrame(rows, "platform_id string, store_id string, barcode string, product_name string")
    spark.sparkContext.setJobGroup("chain", "chain of matches")
    try:
        got = matching.product_match_clusters(catalog).collect()
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {(r.platform_id, r.store_id, r.cluster_id, r.cluster_size) for r in got} == {(f"{k:03d}", "shop", "shop:000", 100) for k in range(100)} and len(got) == 100
    assert jobs < 200
