"""Find catalog products that are probably the same item.

* ``name_duplicates``: equal name keys within one platform.
* ``near_duplicate_names``: trigram Jaccard similarity above a threshold. Two sets of
  n and m trigrams with similarity >= t differ in at most ``d = (n + m)(1 - t) / (1 + t)``
  trigrams. Dealt by hash into more than d / 2 groups, some group differs in one trigram
  at most, which lies in one quarter of the group; the other three quarters are equal.
  Candidates therefore meet on several trigrams from all over the name, not on a word
  that many names hold. Below ``GROUPED_FROM``, groups would be too small, and prefix
  filtering is used: under one global order of trigrams (rarest first), similar sets
  share a trigram among the first ``|S| - ceil(t|S|) + 1`` of each. Every candidate is
  verified exactly, so no true pair is missed and no false pair is reported.
* ``product_match_clusters``: connected components of rows linked by shared barcodes
  or name keys. Links are never expanded into row pairs, and products that share
  nothing take no part in the search for components.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions.text import name_key, trigrams, trim_ws
from shelfsync.operators.components import connected_components
from shelfsync.schemas import CATALOG_KEY
from shelfsync.session import checkpoint_root

#: Lowest similarity for which names are matched by groups of their trigrams.
GROUPED_FROM = 0.7


def keyed_names(catalog: DataFrame) -> DataFrame:
    """(store_id, platform_id, name_key) of rows whose name key is not empty."""
    rows = catalog.where(F.col("product_name").isNotNull()).select(
        "store_id", "platform_id", name_key(F.col("product_name")).alias("name_key"))
    return rows.where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))


def name_duplicates(catalog: DataFrame) -> DataFrame:
    agg = keyed_names(catalog).groupBy("store_id", "name_key").agg(
        F.count(F.lit(1)).alias("n_products"), F.array_sort(F.collect_list("platform_id")).alias("platform_ids"))
    return agg.where(F.col("n_products") >= 2)


def _checkpointed(rows: DataFrame) -> DataFrame:
    """The rows as stored in the shared checkpoint folder, which cuts the lineage."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def _sharing_a_rare_gram(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs of names that share one of their rarest trigrams; good for any threshold, slow where few words make up many names."""
    grams = sets.select("name_key", "n", F.explode("grams").alias("gram"))
    freq = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    ranked = grams.join(freq, "gram").withColumn(
        "r", F.row_number().over(Window.partitionBy("name_key").orderBy("df", "gram")))
    prefix_len = F.col("n") - F.floor((F.col("n") * F.lit(num) + F.lit(den - 1)) / F.lit(den)) + 1
    prefix = ranked.where(F.col("r") <= prefix_len).select("gram", "name_key", "n")
    a, b = prefix.alias("a"), prefix.alias("b")
    return a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.name_key") < F.col("b.name_key"))
                  & (F.col("b.n") * F.lit(den) >= F.col("a.n") * F.lit(num))
                  & (F.col("a.n") * F.lit(den) >= F.col("b.n") * F.lit(num)))


def _sharing_most_of_a_group(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs of names that share all but a quarter of one group of their trigrams, and differ in few trigrams by a 64-bit sketch."""
    def differing(total: str) -> str:
        return f"({total}) * {max(den - num, 0)}L div {den + num}"

    def groups(total: str) -> str:
        return f"({differing(total)}) div 2 + 1"

    codes = sets.select("name_key", "n", F.expr("array_sort(transform(grams, g -> xxhash64(g)))").alias("codes"))
    # Each trigram flips one bit, so two sketches differ in no more bits than their sets do in trigrams.
    codes = _checkpointed(codes.withColumn("sketch", F.expr("aggregate(codes, 0L, (bits, c) -> bits ^ shiftleft(1L, cast(c & 63 as int)))")))
    fewest, most = groups(f"n + (n * {num} + {den - 1}) div {den}"), groups(f"n + n * {den} div {num}")
    dealt = codes.withColumn("groups", F.explode(F.expr(f"sequence({fewest}, greatest({fewest}, {most}))")))
    dealt = dealt.withColumn("part", F.explode(F.expr("sequence(0L, groups - 1)"))).select(
        "name_key", "n", "sketch", "groups", "part", F.expr("filter(codes, c -> pmod(shiftright(c, 8), groups) = part)").alias("codes"))
    keyed = dealt.withColumn("left_out", F.explode(F.expr("sequence(0, 3)"))).select(
        "name_key", "n", "sketch", "groups", F.expr("xxhash64(groups, part, left_out, filter(codes, c -> (shiftright(c, 6) & 3) <> left_out))").alias("rest"))
    # The names' size does not tell that of their keys, which would be too many to broadcast.
    a, b = keyed.alias("a"), keyed.alias("b").hint("merge")
    return a.join(b, (F.col("a.rest") == F.col("b.rest")) & (F.col("a.groups") == F.col("b.groups")) & (F.col("a.name_key") < F.col("b.name_key"))
                  & F.expr(f"bit_count(a.sketch ^ b.sketch) <= {differing('a.n + b.n')}"))


def similar_name_keys(keys: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (key_a < key_b) of distinct name keys with trigram Jaccard >= ``threshold``."""
    t = Fraction(threshold).limit_denominator(1_000_000)
    num, den = t.numerator, t.denominator
    # Names are short, but each makes much work: a fixed number of tasks keeps them from being gathered in a few.
    spread = keys.repartition(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sets = spread.select("name_key", trigrams("name_key").alias("grams")).withColumn("n", F.size("grams").cast("long")).where(
        F.col("n") > 0)
    cand = (_sharing_most_of_a_group if threshold >= GROUPED_FROM else _sharing_a_rare_gram)(sets, num, den)
    # Stored, as the exact check would otherwise run within the join, once for each key that two names share.
    cand = _checkpointed(cand.select(F.col("a.name_key").alias("key_a"), F.col("b.name_key").alias("key_b")).distinct())
    ver = cand.select("key_a", "key_b", trigrams("key_a").alias("ga"), trigrams("key_b").alias("gb"))
    ver = ver.withColumn("shared", F.size(F.array_intersect("ga", "gb"))).withColumn("all", F.size("ga") + F.size("gb") - F.col("shared"))
    ver = ver.where(F.col("shared") * F.lit(den) >= F.col("all") * F.lit(num))
    return ver.select("key_a", "key_b", (F.col("shared") / F.col("all")).alias("similarity"))


def near_duplicate_names(catalog: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Row pairs whose name keys differ but are trigram-similar at ``threshold`` or more."""
    rows = keyed_names(catalog)
    pairs = similar_name_keys(rows.select("name_key").distinct(), threshold)
    ra = rows.select(F.col("name_key").alias("key_a"), F.col("store_id").alias("s1"), F.col("platform_id").alias("p1"))
    rb = rows.select(F.col("name_key").alias("key_b"), F.col("store_id").alias("s2"), F.col("platform_id").alias("p2"))
    j = pairs.join(ra, "key_a").join(rb, "key_b")
    first = (F.col("s1") < F.col("s2")) | ((F.col("s1") == F.col("s2")) & (F.col("p1") < F.col("p2")))
    return j.select(
        F.when(first, F.col("s1")).otherwise(F.col("s2")).alias("store_id_a"),
        F.when(first, F.col("p1")).otherwise(F.col("p2")).alias("platform_id_a"),
        F.when(first, F.col("s2")).otherwise(F.col("s1")).alias("store_id_b"),
        F.when(first, F.col("p2")).otherwise(F.col("p1")).alias("platform_id_b"),
        "similarity")


def match_links(catalog: DataFrame) -> DataFrame:
    """(node, attr): each catalog key with its trimmed barcode and its name key."""
    rows = catalog.where(F.col("platform_id").isNotNull()).select(
        "store_id", "platform_id", "barcode", "product_name").dropDuplicates(CATALOG_KEY)
    node = F.concat(F.col("store_id"), F.lit(":"), F.col("platform_id"))
    bc = trim_ws(F.col("barcode"))
    by_barcode = rows.where(F.col("barcode").isNotNull() & (bc != "")).select(
        node.alias("node"), F.concat(F.lit("b:"), bc).alias("attr"))
    by_name = keyed_names(rows).select(node.alias("node"), F.concat(F.lit("n:"), F.col("name_key")).alias("attr"))
    return by_barcode.unionByName(by_name).distinct()


def product_match_clusters(catalog: DataFrame) -> DataFrame:
    links = _checkpointed(match_links(catalog).where("node IS NOT NULL"))
    # Most products share nothing. The others are linked to the smallest product with the same barcode or name.
    shared = links.groupBy("attr").agg(F.min("node").alias("first"), F.count("node").alias("n")).where("n > 1").select("attr", "first")
    comp = connected_components(catalog.sparkSession, links.join(shared.hint("merge"), "attr").select(F.col("node").alias("a"), F.col("first").alias("b")))
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = comp.join(sizes.hint("merge"), "component_id")
    parts = F.split(F.col("id"), ":", 2)
    return out.select(parts[1].alias("platform_id"), parts[0].alias("store_id"),
                      F.col("component_id").alias("cluster_id"), "cluster_size")
