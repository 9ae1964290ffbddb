"""The data-quality suite: per platform, a not-empty check and a required-fields check.

All six results come from one grouped aggregate over the rows (one scan), joined to
the fixed list of expected platforms so a platform without rows still gets its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.platforms import PLATFORMS

CHECK_COLUMNS = ["store_id", "check_name", "passed", "severity", "skipped", "product_count",
                 "null_platform_id", "null_product_name", "description"]


def _platform_counts(rows: DataFrame, platforms=PLATFORMS) -> DataFrame:
    spark = rows.sparkSession
    expected = spark.createDataFrame(
        [(name, p.title, i) for i, (name, p) in enumerate(platforms.items())], "store_id string, title string, ord int")
    counts = (rows.where(F.col("store_id").isin(*platforms)).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("platform_id").isNull()).alias("a"),
        F.count_if(F.col("product_name").isNull()).alias("b")))
    # At most one row per expected platform, so the broadcast side has a proven bound.
    return (expected.join(F.broadcast(counts), "store_id", "left")
            .select("store_id", "title", "ord", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.col("a").cast("bigint").alias("a"), F.col("b").cast("bigint").alias("b")))


def _not_empty_columns() -> list:
    empty = F.col("n") == 0
    return [
        F.col("store_id"), F.lit("products_not_empty").alias("check_name"), (~empty).alias("passed"),
        F.when(empty, F.lit("ERROR")).alias("severity"), F.lit(False).alias("skipped"),
        F.col("n").alias("product_count"), F.lit(None).cast("bigint").alias("null_platform_id"),
        F.lit(None).cast("bigint").alias("null_product_name"),
        F.when(empty, F.format_string("No %s products found in database", F.col("title")))
        .otherwise(F.format_string("Found %d %s products", F.col("n"), F.col("title"))).alias("description"),
        F.col("ord"), F.lit(0).alias("k")]


def _required_fields_columns() -> list:
    empty = F.col("n") == 0
    missing = (F.col("a") > 0) | (F.col("b") > 0)
    issues = F.concat_ws(
        "; ",
        F.when(F.col("a") > 0, F.format_string("%d products missing platform_id", F.col("a"))),
        F.when(F.col("b") > 0, F.format_string("%d products missing product_name", F.col("b"))))
    return [
        F.col("store_id"), F.lit("products_have_required_fields").alias("check_name"),
        (empty | ~missing).alias("passed"),
        F.when(~empty & missing, F.lit("WARN")).alias("severity"), empty.alias("skipped"),
        F.col("n").alias("product_count"),
        F.when(~empty, F.col("a")).alias("null_platform_id"),
        F.when(~empty, F.col("b")).alias("null_product_name"),
        F.when(empty, F.lit("No products to check"))
        .when(missing, issues).otherwise(F.lit("All required fields are populated")).alias("description"),
        F.col("ord"), F.lit(1).alias("k")]


def check_not_empty(rows: DataFrame) -> DataFrame:
    return _platform_counts(rows).select(*_not_empty_columns()).orderBy("ord").select(
        "store_id", "passed", "severity", "product_count", "description")


def check_required_fields(rows: DataFrame) -> DataFrame:
    return _platform_counts(rows).select(*_required_fields_columns()).orderBy("ord").select(
        "store_id", "passed", "severity", "skipped", "product_count", "null_platform_id", "null_product_name",
        "description")


def run_checks(rows: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Both checks for each of ``platforms`` (descriptions by name), from one aggregate over one scan."""
    both = F.array(F.struct(*_not_empty_columns()), F.struct(*_required_fields_columns()))
    return _platform_counts(rows, platforms).select(F.inline(both)).orderBy("ord", "k").select(*CHECK_COLUMNS)
