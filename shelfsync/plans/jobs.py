"""One job per report: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the landed tables (``api_pages.parquet`` and so on).
Each job reads its tables with declared schemas, applies the report's default
parameters, and returns a lazy DataFrame; callers decide how to write or show it.
Parameterised variants are the operator functions themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import (catalog, checks, health, history, matching, merge, orders, pages, paging,
                                 products, runs, scans, schema_evolution, signing)
from shelfsync.platforms import PLATFORMS
from shelfsync.schemas import PRODUCT_COLUMNS
from shelfsync.session import new_work_dir, ship_package
from shelfsync.sinks import parquet as sink
from shelfsync.sources.tables import read_pages, read_table


def _pages(spark, root):
    return read_pages(spark, root)


def _catalog(spark, root):
    return read_table(spark, root, "product_catalog", missing_ok=True)


def _runs(spark, root):
    return read_table(spark, root, "sync_runs")


def _obs(spark, root):
    return products.observations(_pages(spark, root))


# Pages ---------------------------------------------------------------------------

def _with_error_table(spark: SparkSession, classified: DataFrame, purpose: str) -> DataFrame:
    """Write the classification once, copy its non-ok pages to an error table, return it read back."""
    out = new_work_dir(spark, purpose)
    classified.write.parquet(f"{out}/classified")
    result = spark.read.schema(classified.schema).parquet(f"{out}/classified")
    result.where(F.col("status") != "ok").write.parquet(f"{out}/page_errors")
    return result


def classify_shopee_pages(spark: SparkSession, root: str) -> DataFrame:
    return _with_error_table(spark, pages.classify_shopee_pages(_pages(spark, root)), "classify_shopee_pages")


def classify_coded_pages(spark: SparkSession, root: str) -> DataFrame:
    return _with_error_table(spark, pages.classify_coded_pages(_pages(spark, root)), "classify_coded_pages")


def quarantine_bad_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the distinct pages once, in two parts: failed ones in quarantine, ok ones to pass on unchanged."""
    out = new_work_dir(spark, "quarantine_bad_pages")
    landed = _pages(spark, root)
    classified = pages.classified_with_body(landed).withColumn("quarantined", F.col("status") != "ok")
    classified.write.partitionBy("quarantined").parquet(f"{out}/pages")
    written = spark.read.schema(classified.schema).parquet(f"{out}/pages").where("quarantined")
    return pages.split_classified(written, landed.columns)[1]


def barcode_source_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return products.barcode_source_breakdown(_pages(spark, root))


def sku_inventory(spark: SparkSession, root: str) -> DataFrame:
    return products.sku_inventory(read_pages(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    return products.price_history({name: read_table(spark, root, name) for name in ("api_pages", "detail_pages")})


def unnest_products(spark: SparkSession, root: str) -> DataFrame:
    return products.unnest_products(_pages(spark, root))


def normalize_shopee(spark: SparkSession, root: str) -> DataFrame:
    return products.normalize_shopee(_pages(spark, root))


def normalize_lazada(spark: SparkSession, root: str) -> DataFrame:
    return products.normalize_lazada(_pages(spark, root))


def normalize_redmart(spark: SparkSession, root: str) -> DataFrame:
    return products.normalize_redmart(_pages(spark, root))


def evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each platform's rows arrive in one table with the columns they have; its schema grows to hold them."""
    out = new_work_dir(spark, "evolve_schema")
    schema_evolution.product_rows(_pages(spark, root)).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    shared = [c for c in PRODUCT_COLUMNS if all(c in schema_evolution.native_columns(p) for p in PLATFORMS)]
    sink.replace_table(spark, f"{out}/products", rows.select(*shared, "page_id", "pos").limit(0), ["store_id"])
    for platform in PLATFORMS:
        sink.replace_partitions(spark, f"{out}/products", schema_evolution.native_rows(rows, platform))
    return sink.read(spark, f"{out}/products").select(*PRODUCT_COLUMNS, "page_id", "pos")


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    return merge.dedupe_by_key(_obs(spark, root))


# Paging ------------------------------------------------------------------------------

def truncate_page_chain(spark: SparkSession, root: str) -> DataFrame:
    return paging.truncate_page_chain(_pages(spark, root))


def next_cursor_pages(spark: SparkSession, root: str) -> DataFrame:
    return paging.next_cursor_pages(_pages(spark, root))


def follow_cursor_chain(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return paging.follow_cursor_chain(_pages(spark, root))


def plan_offset_pages(spark: SparkSession, root: str) -> DataFrame:
    return paging.plan_offset_pages(_pages(spark, root))


def plan_numbered_pages(spark: SparkSession, root: str) -> DataFrame:
    return paging.plan_numbered_pages(_pages(spark, root))


def page_gaps(spark: SparkSession, root: str) -> DataFrame:
    return paging.page_gaps(_pages(spark, root))


def page_totals(spark: SparkSession, root: str) -> DataFrame:
    return paging.page_totals(_pages(spark, root))


def resume_stopped_scans(spark: SparkSession, root: str) -> DataFrame:
    return paging.resume_stopped_scans(_pages(spark, root), _runs(spark, root))


# Scans -------------------------------------------------------------------------------

def filter_active_item_ids(spark: SparkSession, root: str) -> DataFrame:
    return scans.filter_active_item_ids(_pages(spark, root))


def scan_shopee_item_ids(spark: SparkSession, root: str) -> DataFrame:
    return scans.scan_shopee_item_ids(_pages(spark, root))


def batch_item_ids(spark: SparkSession, root: str) -> DataFrame:
    return scans.batch_item_ids(_pages(spark, root))


def lookup_item_details(spark: SparkSession, root: str) -> DataFrame:
    return scans.lookup_item_details(_pages(spark, root))


def scan_shopee_products(spark: SparkSession, root: str) -> DataFrame:
    return scans.scan_shopee_products(_pages(spark, root))


def scan_lazada_products(spark: SparkSession, root: str) -> DataFrame:
    return scans.scan_lazada_products(_pages(spark, root))


def scan_redmart_products(spark: SparkSession, root: str) -> DataFrame:
    return scans.scan_redmart_products(_pages(spark, root))


def scan_shopee_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.scan_shopee_orders(orders.latest_order_status(orders.order_observations(_pages(spark, root))))


# Catalog reports -------------------------------------------------------------------

def scan_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.scan_catalog(_catalog(spark, root))


def product_count(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_count(_catalog(spark, root), "shopee")


def null_field_count(spark: SparkSession, root: str) -> DataFrame:
    return catalog.null_field_count(_catalog(spark, root), "shopee")


def count_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return catalog.count_by_platform(_catalog(spark, root))


def preview_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.preview_catalog(_catalog(spark, root))


def out_of_stock_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog.out_of_stock_products(_catalog(spark, root))


def stock_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return catalog.stock_by_platform(_catalog(spark, root))


def top_stock_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog.top_stock_products(_catalog(spark, root))


def image_coverage(spark: SparkSession, root: str) -> DataFrame:
    return catalog.image_coverage(_catalog(spark, root))


def catalog_key_integrity(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_key_integrity(_catalog(spark, root))


def approx_stock_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return catalog.approx_stock_quantiles(_catalog(spark, root))


def sample_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.sample_catalog(_catalog(spark, root))


def cross_platform_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.cross_platform_barcodes(_catalog(spark, root))


def duplicate_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.duplicate_barcodes(_catalog(spark, root))


def name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return matching.name_duplicates(_catalog(spark, root))


def near_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return matching.near_duplicate_names(_catalog(spark, root))


def product_match_clusters(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return matching.product_match_clusters(_catalog(spark, root))


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_empty(_catalog(spark, root))


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_required_fields(_catalog(spark, root))


def run_checks(spark: SparkSession, root: str) -> DataFrame:
    """The six checks on the catalog, appended to a check results table under this run's id."""
    out = new_work_dir(spark, "run_checks")
    results = checks.run_checks(_catalog(spark, root))
    run_id = out.rsplit("-", 1)[-1]
    sink.append_batch(results.withColumn("checked_at", F.current_timestamp()), f"{out}/check_results", "run_id", run_id)
    schema = results.withColumn("checked_at", F.current_timestamp()).withColumn("run_id", F.lit(run_id)).schema
    return (spark.read.schema(schema).parquet(f"{out}/check_results").where(F.col("run_id") == run_id)
            .select(*checks.CHECK_COLUMNS))


# History -----------------------------------------------------------------------------

def stock_history(spark: SparkSession, root: str) -> DataFrame:
    return history.stock_history(_obs(spark, root))


def catalog_versions(spark: SparkSession, root: str) -> DataFrame:
    return history.catalog_versions(_obs(spark, root))


def catalog_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The catalog at the midpoint of the landed fetch period (a default moment)."""
    p = _pages(spark, root)
    mid = p.agg(F.timestamp_micros(((F.unix_micros(F.min("fetched_at")) + F.unix_micros(F.max("fetched_at")))
                                    / 2).cast("bigint"))).scalar()
    return history.catalog_as_of(products.observation_rows(p), mid)


def catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    return history.catalog_drift(_catalog(spark, root), products.observation_rows(_pages(spark, root)))


def catalog_diff_between_loads(spark: SparkSession, root: str) -> DataFrame:
    return history.catalog_diff_between_loads(merge.dedupe_by_key(_obs(spark, root)), _runs(spark, root))


def most_updated_products(spark: SparkSession, root: str) -> DataFrame:
    return history.most_updated_products(_obs(spark, root))


def delisted_products(spark: SparkSession, root: str) -> DataFrame:
    p = _pages(spark, root)
    as_of = p.agg(F.max("fetched_at")).scalar()
    return history.delisted_products(_catalog(spark, root), products.observation_rows(p), as_of)


def catalog_growth(spark: SparkSession, root: str) -> DataFrame:
    return history.catalog_growth(products.observation_rows(_pages(spark, root)))


def stock_outage_periods(spark: SparkSession, root: str) -> DataFrame:
    return history.stock_outage_periods(_obs(spark, root))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return health.approx_distinct_products(_obs(spark, root))


# Orders ------------------------------------------------------------------------------

def latest_order_status(spark: SparkSession, root: str) -> DataFrame:
    out = orders.latest_order_status(orders.order_observations(_pages(spark, root)))
    return out.drop("seen_at")


def daily_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return orders.daily_order_counts(orders.latest_order_status(orders.order_observations(_pages(spark, root))))


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_status_transitions(orders.order_observations(_pages(spark, root)))


# Runs and fetch health ---------------------------------------------------------------

def load_freshness(spark: SparkSession, root: str) -> DataFrame:
    r = _runs(spark, root)
    as_of = r.agg(F.max("started_at")).scalar()
    return runs.load_freshness(read_table(spark, root, "seller_accounts"), r, as_of)


def sync_run_durations(spark: SparkSession, root: str) -> DataFrame:
    return runs.sync_run_durations(_runs(spark, root))


def late_pages(spark: SparkSession, root: str) -> DataFrame:
    return runs.late_pages(_pages(spark, root), _runs(spark, root))


def page_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return health.page_error_summary(_pages(spark, root))


def api_error_messages(spark: SparkSession, root: str) -> DataFrame:
    return health.api_error_messages(_pages(spark, root))


def duplicate_page_landings(spark: SparkSession, root: str) -> DataFrame:
    return health.duplicate_page_landings(_pages(spark, root))


def request_rate_per_account(spark: SparkSession, root: str) -> DataFrame:
    return health.request_rate_per_account(_pages(spark, root))


def landing_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return health.landing_delay_quantiles(_pages(spark, root))


# Signing -----------------------------------------------------------------------------

def sign_lazada_requests(spark: SparkSession, root: str) -> DataFrame:
    return signing.sign_lazada_requests(read_table(spark, root, "pending_requests"),
                                        read_table(spark, root, "seller_accounts"))


def sign_shopee_requests(spark: SparkSession, root: str) -> DataFrame:
    return signing.sign_shopee_requests(read_table(spark, root, "pending_requests"),
                                        read_table(spark, root, "seller_accounts"))
