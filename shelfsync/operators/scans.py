"""Scans as the live fetcher sees them: listed ids, detail batches and product rows.

A live scan stops at its first failed (or, for Shopee lists, last) page, so each scan
here keeps only the pages that ``truncate_page_chain`` keeps. Elements travel as
narrow arrays with their page until the chain is cut, so each body is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions import json as J
from shelfsync.operators.pages import V, with_page_status
from shelfsync.operators.paging import active_items_sql, listed_items_sql, truncated_chains
from shelfsync.operators.products import NORMALIZED_COLUMNS, normalize, product_pages, unified_products_sql

DETAIL_BATCH = 50


def _id_list_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("platform") == "shopee") & (F.col("resource") == "item_list"))


def filter_active_item_ids(pages: DataFrame) -> DataFrame:
    """Listed Shopee ids that are present and active, from every ok list page."""
    st = with_page_status(_id_list_pages(pages)).where(F.col("status") == "ok")
    kept = st.select("load_id", "account", "page_id", "page_no",
                     F.explode(F.expr(active_items_sql(listed_items_sql()))).alias("x"))
    out = kept.select("load_id", "account", "page_id", "page_no", F.col("x.pos").cast("int").alias("pos"),
                      F.col("x.item_id").alias("item_id"))
    return out.dropDuplicates(["page_id", "pos"])


def _kept_id_pages(pages: DataFrame) -> DataFrame:
    """Kept Shopee list pages with their active ids as a narrow array ``ids``."""
    chains = truncated_chains(_id_list_pages(pages),
                              carry={"ids": F.expr(active_items_sql(listed_items_sql()))})
    return chains.where(F.col("status") == "ok")


def scan_shopee_item_ids(pages: DataFrame) -> DataFrame:
    """Active ids each Shopee list scan returns, up to its first failed or last page."""
    kept = _kept_id_pages(pages)
    return kept.select("load_id", "account", "page_id", "page_no", F.explode("ids").alias("x")).select(
        "load_id", "account", "page_id", "page_no", F.col("x.pos").cast("int").alias("pos"),
        F.col("x.item_id").alias("item_id"))


def batch_item_ids(pages: DataFrame) -> DataFrame:
    """Each load's listed ids cut into detail-request batches of at most 50, in listing order.

    The running position of each page's first id comes from a window over one row per
    page (not per id); ids then get their global index without another sort.
    """
    kept = _kept_id_pages(pages).select("load_id", "account", "page_no", "ids",
                                        F.size("ids").cast("bigint").alias("n"))
    w = Window.partitionBy("load_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.withColumn("start", F.coalesce(F.sum("n").over(w), F.lit(0)))
    ids = starts.select("load_id", "account", "start", F.posexplode("ids").alias("i", "x"))
    ids = ids.select("load_id", "account", (F.col("start") + F.col("i")).alias("idx"),
                     F.col("x.item_id").alias("item_id"))
    batches = ids.withColumn("batch_no", F.floor(F.col("idx") / F.lit(DETAIL_BATCH)).cast("bigint")).groupBy(
        "load_id", "batch_no").agg(F.max("account").alias("account"),
                                   F.array_sort(F.collect_list(F.struct("idx", "item_id"))).alias("run"))
    return batches.select(
        "load_id", "account", "batch_no", F.size("run").alias("n_ids"),
        F.array_join(F.transform("run", lambda r: r["item_id"].cast("string")), ",").alias("item_id_list"),
        F.lit("false").alias("need_tax_info"), F.lit("false").alias("need_complaint_policy"))


def detail_elements(pages: DataFrame) -> DataFrame:
    """(load_id, page_id, pos, item_id) of every element of ok Shopee detail pages, copies once."""
    scoped = pages.where((F.col("platform") == "shopee") & (F.col("resource") == "item_detail"))
    st = with_page_status(scoped).where(F.col("status") == "ok")
    ids = F.expr(f"transform({J.list_only(V, '$.response.item_list')}, (e, i) -> "
                 f"named_struct('pos', i, 'item_id', {J.integer('e', '$.item_id')}))")
    out = st.select("load_id", "page_id", F.explode(ids).alias("x")).select(
        "load_id", "page_id", F.col("x.pos").alias("pos"), F.col("x.item_id").alias("item_id"))
    return out.dropDuplicates(["page_id", "pos"])


def lookup_item_details(pages: DataFrame) -> DataFrame:
    """Each listed (load, id) with how often it was listed and how many details came back."""
    listed = scan_shopee_item_ids(pages).groupBy("load_id", "item_id").agg(
        F.max("account").alias("account"), F.count(F.lit(1)).alias("n_listed"))
    details = (detail_elements(pages).where(F.col("item_id").isNotNull())
               .groupBy("load_id", "item_id").agg(F.count(F.lit(1)).alias("n_details")))
    out = listed.join(details, ["load_id", "item_id"], "left")
    return out.select("load_id", "item_id", "account", "n_listed",
                      F.coalesce("n_details", F.lit(0)).alias("n_details"),
                      F.coalesce(F.col("n_details") > 0, F.lit(False)).alias("found"))


def scan_shopee_products(pages: DataFrame) -> DataFrame:
    """Shopee detail rows whose id was listed by the same load's kept list pages."""
    listed = scan_shopee_item_ids(pages).select("load_id", "item_id")
    return normalize(pages, "shopee").join(listed, ["load_id", "item_id"], "left_semi").select(*NORMALIZED_COLUMNS)


def _scan_products(pages: DataFrame, platform: str) -> DataFrame:
    """Unified rows travel with their page until the chain is cut, so pages are read and parsed once."""
    kept = truncated_chains(product_pages(pages, [platform]), carry={"products": F.expr(unified_products_sql(platform))}).where(F.col("status") == "ok")
    rows = kept.select("load_id", "account", "page_id", "fetched_at", "page_no", F.explode("products").alias("x"))
    return rows.select("*", "x.*").select(*NORMALIZED_COLUMNS)


def scan_lazada_products(pages: DataFrame) -> DataFrame:
    return _scan_products(pages, "lazada")


def scan_redmart_products(pages: DataFrame) -> DataFrame:
    return _scan_products(pages, "redmart")
