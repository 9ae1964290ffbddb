"""Cases that once lost or misplaced rows: folder tables, repeated keys, side tables, prices."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfsync.operators import orders, products
from shelfsync.operators.pages import with_page_status
from shelfsync.plans import jobs
from shelfsync.schemas import API_PAGES
from shelfsync.session import new_work_dir
from shelfsync.streaming import jobs as streams


def _page(page_id, platform, resource, body, minute=0):
    at = dt.datetime(2026, 3, 1, 0, minute)
    return (page_id, f"L{platform}", platform, f"{platform}-1", resource, 1, {}, at, at, 200, body if isinstance(body, str) else json.dumps(body), None)


def test_stream_reads_a_folder_of_part_files(spark, sf0001):
    root = new_work_dir(spark, "folder-table")
    for name in ("api_pages", "sync_runs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    got = {tuple(r) for r in streams.stream_order_status(spark, root).select("order_sn", "order_status", "observations").collect()}
    want = {tuple(r) for r in jobs.latest_order_status(spark, sf0001).select("order_sn", "order_status", "observations").collect()}
    assert got == want and got


def test_repeated_json_keys_are_not_malformed(spark):
    body = '{"error": "", "error": "", "response": {"item_list": [{"item_id": 7, "item_name": "made up"}]}}'
    pages = spark.createDataFrame([_page(1, "shopee", "item_detail", body)], API_PAGES)
    assert with_page_status(pages).first().status == "ok"
    assert products.normalize_shopee(pages).first().platform_id == "7"


def test_orders_without_a_creation_time_are_counted(spark):
    latest = spark.createDataFrame([("a", "S1", "READY", None)], "account string, order_sn string, order_status string, create_time timestamp")
    assert [tuple(r) for r in orders.daily_order_counts(latest).collect()] == [("a", None, "READY", 1)]


def test_prices_and_barcode_sources(spark):
    def shopee(page_id, minute, price, gtin="00"):
        return _page(page_id, "shopee", "item_detail", {"error": "", "response": {"item_list": [
            {"item_id": 7, "gtin_code": gtin, "item_sku": "", "price_info": [{"currency": "SGD", "current_price": price}]}]}}, minute)
    pages = spark.createDataFrame([shopee(1, 0, 12.5), shopee(2, 5, "12.50"), shopee(3, 9, 12.5, "955")], API_PAGES)
    campaign = spark.createDataFrame([shopee(4, 7, "9.9")], API_PAGES)
    rows = products.price_history({"api_pages": pages, "detail_pages": campaign}).orderBy("fetched_at").collect()
    assert [(r.source, r.page_id, r.price, r.prev_price, r.currency) for r in rows] == [
        ("api_pages", 1, 12.5, None, "SGD"), ("detail_pages", 4, 9.9, 12.5, "SGD"), ("api_pages", 3, 12.5, 9.9, "SGD")]
    assert [tuple(r) for r in products.barcode_source_breakdown(pages).collect()] == [("shopee", "gtin", 1, 0)]
    assert [tuple(r) for r in products.barcode_source_breakdown(pages.where(F.col("page_id") < 3)).collect()] == [("shopee", "sku", 1, 1)]


def test_valid_body_over_the_size_limit_is_an_error_that_names_the_page(spark):
    import pytest
    small = spark.createDataFrame([_page(77, "lazada", "products", '{"code": "0"}')], API_PAGES)
    numbers = F.repeat(F.lit("1,"), 30_000_000)
    large = small.withColumn("body", F.concat(F.lit('{"code": "0", "made up": ['), numbers, F.lit("1]}")))
    with pytest.raises(Exception, match="page 77 is too large"):
        with_page_status(large).select("status").collect()
    cut = small.withColumn("body", F.concat(F.lit('{"code": "0", "made up": ['), numbers))
    assert with_page_status(cut).select("status").first().status == "malformed"
