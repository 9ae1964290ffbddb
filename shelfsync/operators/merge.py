"""Pick winners per key and merge them into the catalog.

Winners are chosen with ``max_by`` over an ordering struct inside a grouped
aggregate, so Spark combines map-side before the shuffle: a key that holds a large
share of the rows costs one partial row per task, not one task holding the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.operators.products import OBSERVATION_ORDER
from shelfsync.schemas import CATALOG_COLUMNS, CATALOG_KEY, PRODUCT_COLUMNS

VALUE_COLUMNS = [c for c in PRODUCT_COLUMNS if c not in CATALOG_KEY]
ORDER_COLUMNS = ["_fetched_at", "_page_no", "_pos", "_page_id"]


def latest(values: list[str], order: list[str]) -> Column:
    """Aggregate: the struct of ``values`` from the row that is greatest by ``order``."""
    return F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str], order=OBSERVATION_ORDER,
                   count_as: str | None = None) -> DataFrame:
    """One row per ``keys`` holding the latest row's ``values``; optionally the row count."""
    aggs = [latest(values, order).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = rows.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values],
                      *([count_as] if count_as else []))


def dedupe_by_key(observations: DataFrame) -> DataFrame:
    """Within each load, the latest row per catalog key, and how many rows the key had."""
    values = VALUE_COLUMNS + ["account", "page_id", "pos"]
    out = latest_per_key(observations, ["load_id"] + CATALOG_KEY, values, count_as="n_rows")
    return out.select("load_id", *CATALOG_KEY, "product_name", "barcode", "image_url", "stock", "item_id",
                      "rpc", "account", "page_id", "pos", "n_rows")


def as_candidates(rows: DataFrame) -> DataFrame:
    """Unified rows as merge candidates: catalog columns plus their observation order.

    ``loaded_at`` of a candidate is when its page landed, so a merged row records when
    its values arrived, and merging the same pages again gives the same table.
    """
    return rows.select(
        *PRODUCT_COLUMNS, "load_id", F.col("landed_at").alias("loaded_at"),
        F.col("fetched_at").alias("_fetched_at"), F.col("page_no").alias("_page_no"),
        F.col("pos").alias("_pos"), F.col("page_id").alias("_page_id"))


def with_order_columns(catalog: DataFrame) -> DataFrame:
    """Catalog rows with the hidden order columns, NULL when the table does not carry them."""
    out = catalog
    for name, kind in zip(ORDER_COLUMNS, ["timestamp", "bigint", "int", "bigint"]):
        if name not in catalog.columns:
            out = out.withColumn(name, F.lit(None).cast(kind))
    return out.select(*CATALOG_COLUMNS, *ORDER_COLUMNS)


def merge_latest(existing: DataFrame, candidates: DataFrame, newer_wins: bool = False) -> DataFrame:
    """The merged rows of every key in ``existing`` or ``candidates``.

    Candidates are reduced to one per key (latest observation order) and replace the
    existing row whole, NULLs included. With ``newer_wins`` an existing row that was
    itself merged from a later observation is kept, so a late page cannot overwrite a
    newer version. Both sides meet in one grouped aggregate: a single shuffle on the key.
    """
    old = with_order_columns(existing)
    rank_old = (F.when(F.col("_fetched_at").isNotNull(), F.lit(1)).otherwise(F.lit(0))
                if newer_wins else F.lit(0))
    both = (old.withColumn("_prio", rank_old)
            .unionByName(candidates.select(*CATALOG_COLUMNS, *ORDER_COLUMNS).withColumn("_prio", F.lit(1))))
    values = [c for c in CATALOG_COLUMNS if c not in CATALOG_KEY] + ORDER_COLUMNS + ["_prio"]
    merged = latest_per_key(both, CATALOG_KEY, values, order=["_prio"] + ORDER_COLUMNS)
    return merged.drop("_prio")


def reject_null_ids(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rows with a NULL platform_id cannot be keyed and are set aside."""
    return rows.where(F.col("platform_id").isNotNull()), rows.where(F.col("platform_id").isNull())
