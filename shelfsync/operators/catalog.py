"""Reports over the catalog table: counts, stock, images, keys, samples and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions.text import is_blank, trim_ws
from shelfsync.schemas import CATALOG_COLUMNS

# Hot platforms are split into this many hash buckets before ranking.
RANK_BUCKETS = 64


def scan_catalog(catalog: DataFrame, platform: str | None = None) -> DataFrame:
    """Every catalog row, or those of one platform (exact, case-sensitive match)."""
    rows = catalog if platform is None else catalog.where(F.col("store_id") == F.lit(platform))
    return rows.select(*CATALOG_COLUMNS)


def product_count(catalog: DataFrame, platform: str) -> DataFrame:
    """One row: the platform and its number of catalog rows (0 when none)."""
    return (catalog.where(F.col("store_id") == F.lit(platform)).agg(F.count(F.lit(1)).alias("product_count"))
            .select(F.lit(platform).alias("store_id"), "product_count"))


def null_field_count(catalog: DataFrame, platform: str) -> DataFrame:
    """One row per catalog column with its NULL count for one platform, from a single pass."""
    rows = catalog.where(F.col("store_id") == F.lit(platform))
    counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CATALOG_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in CATALOG_COLUMNS)
    return counts.select(F.lit(platform).alias("store_id"),
                         F.expr(f"stack({len(CATALOG_COLUMNS)}, {pairs}) AS (field, null_count)"))


def count_by_platform(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("store_id").agg(F.count(F.lit(1)).alias("product_count"))


def preview_catalog(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by (store_id, platform_id) in code-point order; a distributed top-n."""
    return catalog.select(*CATALOG_COLUMNS).orderBy("store_id", "platform_id").limit(n)


def out_of_stock_products(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("stock") == 0).select(*CATALOG_COLUMNS)


def stock_by_platform(catalog: DataFrame) -> DataFrame:
    agg = catalog.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("products"), F.count("stock").alias("with_stock"),
        F.count_if(F.col("stock") == 0).alias("zero_stock"), F.sum("stock").alias("total_stock"))
    return agg.withColumn("avg_stock", F.when(F.col("with_stock") > 0,
                                              F.col("total_stock") / F.col("with_stock")))


def top_stock_products(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with most stock per platform, ties by platform_id.

    A platform can hold a third of the catalog, so ranking first runs within hash
    buckets of each platform (many tasks), and only the bucket winners meet in the
    final per-platform ranking.
    """
    rows = catalog.where(F.col("stock").isNotNull()).select("store_id", "platform_id", "product_name", "stock")
    order = [F.col("stock").desc(), F.col("platform_id").asc()]
    salted = rows.withColumn("_b", F.pmod(F.xxhash64("platform_id"), F.lit(RANK_BUCKETS)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy("store_id", "_b").orderBy(*order)))
    cand = first.where(F.col("_r") <= k).drop("_r", "_b")
    ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy("store_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("store_id", "rank", "platform_id", "product_name", "stock")


def image_coverage(catalog: DataFrame) -> DataFrame:
    usable = F.col("image_url").isNotNull() & ~is_blank(F.col("image_url"))
    agg = catalog.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("products"), F.count_if(usable).alias("with_image"),
        F.count_if(F.col("image_url").isNotNull() & is_blank(F.col("image_url"))).alias("empty_image"))
    return agg.withColumn("coverage", F.col("with_image") / F.col("products"))


def catalog_key_integrity(catalog: DataFrame) -> DataFrame:
    """Per platform: NULL, placeholder and blank ids, repeated keys and ids that disagree."""
    pid = F.col("platform_id")
    mismatch = pid.isNotNull() & (
        (F.col("item_id").isNotNull() & (F.col("item_id").cast("string") != pid))
        | (F.col("rpc").isNotNull() & (F.col("rpc") != pid)))
    per_key = catalog.groupBy("store_id", "platform_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(mismatch).alias("mm"))
    return per_key.groupBy("store_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(pid.isNull(), F.col("n")).otherwise(0)).alias("null_platform_id"),
        F.sum(F.when(pid == "None", F.col("n")).otherwise(0)).alias("placeholder_none"),
        F.sum(F.when(pid.isNotNull() & is_blank(pid), F.col("n")).otherwise(0)).alias("blank_platform_id"),
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
        F.sum("mm").alias("id_mismatch"),
    ).select("store_id", *[F.col(c).cast("bigint").alias(c) for c in
                           ["rows", "null_platform_id", "placeholder_none", "blank_platform_id",
                            "duplicate_keys", "id_mismatch"]])


def approx_stock_quantiles(catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of non-NULL stock per platform; rank error about 1/accuracy of n."""
    q = F.percentile_approx("stock", [0.5, 0.9, 0.99], accuracy)
    agg = (catalog.where(F.col("stock").isNotNull()).groupBy("store_id")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("stock").alias("max_stock")))
    return agg.select("store_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"), "max_stock")


def sample_catalog(catalog: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    The draw is a hash of the seed and the row's values, so the same seed on the same
    table keeps the same rows however the table is split into files or partitions.
    """
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in CATALOG_COLUMNS])
    unit = F.pmod(draw, F.lit(1 << 53)) / F.lit(float(1 << 53))
    return catalog.where(unit < F.lit(fraction)).select(*CATALOG_COLUMNS)


def cross_platform_barcodes(catalog: DataFrame) -> DataFrame:
    """Trimmed barcodes found under at least two platforms."""
    rows = catalog.select("store_id", trim_ws(F.col("barcode")).alias("barcode")).where(
        F.col("barcode").isNotNull() & (F.col("barcode") != ""))
    per = rows.groupBy("barcode", "store_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy("barcode").agg(
        F.count(F.lit(1)).alias("n_platforms"), F.sum("n").alias("n_products"),
        F.array_sort(F.collect_list("store_id")).alias("platforms"))
    return agg.where(F.col("n_platforms") >= 2)


def duplicate_barcodes(catalog: DataFrame) -> DataFrame:
    """Trimmed barcodes held by two or more rows of the same platform."""
    rows = catalog.select("store_id", "platform_id", trim_ws(F.col("barcode")).alias("barcode")).where(
        F.col("barcode").isNotNull() & (F.col("barcode") != ""))
    agg = rows.groupBy("store_id", "barcode").agg(
        F.count(F.lit(1)).alias("n_products"), F.array_sort(F.collect_list("platform_id")).alias("platform_ids"))
    return agg.where(F.col("n_products") >= 2)
