"""Mixing sources to token targets: entropy balancing of document rates, rounded into copies.

Among all document rates that give each source its target size, entropy balancing takes those
closest to the prior rates, measured by relative entropy per word. They are the prior rates
times a factor exp(lambda) per source, cut at the highest rate allowed. The multipliers solve a
convex dual problem; each Newton step is one aggregate over all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.llm.components import stored
from shelfsync.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Repeated rows that are counted off in one task.
TIED_ROWS = 50_000


def document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source_key (never null), size in words (a null text has none) and mark, which only copies share."""
    return documents.select("doc_id", source_key(F.col("source")).alias("source_key"), word_count(F.col("text")).alias("size"), mark().alias("mark"))


def mark() -> Column:
    return F.xxhash64("doc_id", "text")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def weighted_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """source_key, source_size and target of every source.

    Sources in code-point order, null last, get the weights in turn. Together they are to have
    ``share`` times all words, in proportion to the weights but at most ``most`` times their own
    size; what is cut off goes to the others by weight. So a target is the smaller of its limit
    and weight x level, with the level that spends all. The windows run over one row per source.
    """
    own = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source_key") == "", "source_key")) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    own = own.withColumn("weight", weight).withColumn("limit", limit)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    all_rows = Window.partitionBy(F.lit(0))
    spent = F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit")
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(all_rows) - spent) / open_weight
    # The first source in this order that stays below its limit fixes the level for all after it.
    turning = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "source_key", "level"))
    return (own.withColumn("level", level).withColumn("level", F.min(turning).over(all_rows)["level"])
            .select("source_key", "source_size", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target")))


def balanced_rates(spark: SparkSession, sizes: DataFrame, targets: DataFrame, most: float, work: str, tolerance: float = 1e-9) -> DataFrame:
    """source_key, source_size, target and factor = exp(lambda); a document's rate is least(most, prior x factor).

    The dual's slope is concave and piecewise linear in the factor, so Newton steps from below
    never overshoot and end after as many steps as there are different sets of capped documents.
    """
    # Stored, the few rows of the targets are known to be few, so that documents are not dealt by source to join them.
    known, step = stored(spark, targets.withColumn("factor", F.lit(0.0)), f"{work}/targets"), 0
    while True:
        rate = F.col("prior") * F.col("factor")
        sums = sizes.join(known, "source_key").groupBy("source_key").agg(
            F.sum(F.col("size") * F.least(F.lit(most), rate)).alias("mass"), F.sum(F.when(rate < most, F.col("size") * F.col("prior")).otherwise(0.0)).alias("slope"))
        gap = F.col("target") - F.col("mass")
        moves = F.coalesce((F.col("slope") > 0) & (gap > tolerance * F.col("target")), F.lit(False))
        known = stored(spark, known.join(sums, "source_key", "left").select("source_key", "source_size", "target",
                       F.when(moves, F.col("factor") + gap / F.col("slope")).otherwise(F.col("factor")).alias("factor"), moves.alias("moved")), f"{work}/newton-{step}")
        moved = known.agg(F.max("moved")).first()[0]
        known, step = known.drop("moved"), step + 1
        if not moved:
            return known


def _rated(sizes: DataFrame, plan: DataFrame, most: float, seed: int) -> DataFrame:
    """Add the plan's columns, the rate, its whole part, and the place in the order for one more copy.

    The place is a random number over the rate's fractional part: documents with a larger part
    tend to come earlier. It is null where the rate has none. Repeated rows share one place.
    """
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("prior") * F.col("factor"))).otherwise(1.0)
    draw = F.pmod(F.xxhash64("mark", F.lit(seed)), F.lit(1 << 40)) + 1
    part = F.col("rate") - F.col("whole")
    return (sizes.join(plan, "source_key").withColumn("rate", rate).withColumn("whole", F.floor(F.col("rate") + 1e-9))
            .withColumn("place", F.when(part > 1e-9, F.least(draw / part, F.lit(float((1 << 60) - 1))).cast("long"))))


def mixing_plan(spark: SparkSession, sizes: DataFrame, targets: DataFrame, most: float = 2.0, seed: int = 0, work: str | None = None) -> DataFrame:
    """What decides the copies of every document, one row per source.

    ``sizes`` has source_key, size, mark and perhaps prior (relative rate, 1 where absent).
    A rate's whole part is copied as it is. The rest goes to documents in a random but stable
    order until the source has its target; the place in that order where it ends is found by
    narrowing a range of places, one aggregate per level, so no source is ever sorted whole.
    ``tied`` rows stand at the place where it ends; ``extra`` of them are copied once more.
    """
    work = work or new_work_dir(spark, "mixing")
    sizes = sizes if "prior" in sizes.columns else sizes.withColumn("prior", F.lit(1.0))
    plan = balanced_rates(spark, sizes, targets, float(most), work)
    rated = stored(spark, _rated(sizes, plan, most, seed).select("source_key", "size", "target", "whole", "place"), f"{work}/rated")
    cuts = rated.groupBy("source_key").agg((F.max("target") - F.sum(F.col("size") * F.col("whole"))).alias("open")).withColumn("cut", F.lit(0).cast("long"))
    for shift in (45, 30, 15, 0):
        inside = rated.where("place is not null").join(cuts, "source_key")
        if shift < 45:
            inside = inside.where((F.col("place") >= F.col("cut")) & (F.col("place") < F.col("cut") + (1 << shift + 15)))
        parts = inside.groupBy("source_key", F.shiftright("place", shift).alias("range")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"), F.max("open").alias("open"))
        before = F.sum("words").over(Window.partitionBy("source_key").orderBy("range")) - F.col("words")
        # The last range that begins before the target is reached.
        begun = parts.withColumn("before", before).where((F.col("before") <= F.col("open")) & (F.col("open") >= 0))
        last = begun.groupBy("source_key").agg(F.max(F.struct("range", (F.col("open") - F.col("before")).alias("open"), "words", "rows")).alias("last"))
        cuts = stored(spark, cuts.join(last, "source_key", "left").select(
            "source_key", F.coalesce("last.open", "open").alias("open"), F.coalesce(F.shiftleft("last.range", shift), "cut").alias("cut"),
            F.coalesce("last.words", F.lit(0)).alias("words"), F.coalesce("last.rows", F.lit(0)).alias("tied")), f"{work}/cut-{shift}")
    extra = F.when(F.col("words") > 0, F.least("tied", F.floor(F.col("open") * F.col("tied") / F.col("words") + 0.5))).otherwise(0)
    return stored(spark, plan.join(cuts, "source_key").withColumn("extra", extra.cast("long")).drop("open", "words"), f"{work}/plan")


def with_copies(spark: SparkSession, sizes: DataFrame, plan: DataFrame, work: str, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Add source_size, target, rate and copies to rows like those that the plan was made for.

    Only the plan is joined, so further columns of ``sizes`` (whole texts, say) stay where they are.
    Where a source's target is reached amid repeated rows, only some of them are copied once more:
    these rows are dealt into numbered parts of bounded size and counted off there.
    """
    sizes = sizes if "prior" in sizes.columns else sizes.withColumn("prior", F.lit(1.0))
    rated = _rated(sizes, plan, most, seed)
    at_cut = F.coalesce(F.col("place") == F.col("cut"), F.lit(False))
    split = at_cut & (F.col("extra") > 0) & (F.col("extra") < F.col("tied"))
    one_more = F.coalesce(F.col("place") < F.col("cut"), F.lit(False)) | (at_cut & (F.col("extra") > 0))
    if plan.where("extra > 0 and extra < tied").isEmpty():
        counted = rated.withColumn("more", one_more)
    else:
        part = F.floor(F.rand(seed) * F.ceil(F.col("tied") / TIED_ROWS)).cast("long")
        tied = stored(spark, rated.where(split).withColumn("part", part), f"{work}/tied")
        parts = tied.groupBy("source_key", "part").agg(F.count(F.lit(1)).alias("rows"))
        parts = parts.select("source_key", "part", (F.sum("rows").over(Window.partitionBy("source_key").orderBy("part")) - F.col("rows")).alias("before"))
        nth = F.row_number().over(Window.partitionBy("source_key", "part").orderBy("mark"))
        tied = tied.withColumn("nth", nth).join(parts, ["source_key", "part"]).withColumn("more", F.col("before") + F.col("nth") <= F.col("extra"))
        counted = rated.where(~split).withColumn("more", one_more).unionByName(tied.drop("part", "nth", "before"))
    return (counted.withColumn("copies", (F.col("whole") + F.col("more").cast("int")).cast("long"))
            .drop("whole", "place", "cut", "tied", "extra", "more", "factor", "prior", "mark"))


def mixed_sources(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target, taken and copies of every document, for ``weighted_targets``.

    Null sources are one source. Documents without words keep their place in the mix and add nothing.
    Repeated rows and rows without an id are documents like others, each with copies of its own.
    """
    work = new_work_dir(spark, "mixing")
    sizes = stored(spark, document_sizes(documents), f"{work}/sizes")
    plan = mixing_plan(spark, sizes, weighted_targets(sizes), work=work)
    return with_copies(spark, sizes, plan, work).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate")


def mixed_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents in the mix, each as often as it is taken, with the columns of ``documents``."""
    work = new_work_dir(spark, "mixing")
    sizes = stored(spark, document_sizes(documents), f"{work}/sizes")
    plan = mixing_plan(spark, sizes, weighted_targets(sizes), work=work)
    whole = documents.select(F.struct("*").alias("document"), source_key(F.col("source")).alias("source_key"), word_count(F.col("text")).alias("size"), mark().alias("mark"))
    taken = with_copies(spark, whole, plan, work).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
