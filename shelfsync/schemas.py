"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema keeps a changed or missing column from silently
changing a job's output, and lets a missing table read as empty.
"""

from pyspark.sql.types import (BooleanType, IntegerType, LongType, MapType, StringType, StructField,
                               StructType, TimestampType)

S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType()
SMAP = MapType(StringType(), StringType())


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


API_PAGES = _schema(
    ("page_id", L), ("load_id", S), ("platform", S), ("account", S), ("resource", S), ("page_no", L),
    ("params", SMAP), ("fetched_at", T), ("landed_at", T), ("http_status", I), ("body", S),
    ("transport_error", S))

SYNC_RUNS = _schema(
    ("load_id", S), ("run_id", S), ("job_name", S), ("trigger", S), ("account", S), ("platform", S),
    ("scheduled_at", T), ("started_at", T), ("finished_at", T), ("status", S))

PRODUCT_CATALOG = _schema(
    ("platform_id", S), ("product_name", S), ("barcode", S), ("image_url", S), ("stock", L), ("store_id", S),
    ("item_id", L), ("rpc", S), ("load_id", S), ("loaded_at", T))

PENDING_REQUESTS = _schema(
    ("request_id", L), ("account", S), ("platform", S), ("method", S), ("url", S), ("params", SMAP),
    ("access_token", S), ("sign_at", T))

SELLER_ACCOUNTS = _schema(
    ("account", S), ("platform", S), ("region", S), ("shop_id", L), ("partner_id", L), ("app_key", S),
    ("app_secret", S), ("store_id", S), ("base_url", S), ("active", B), ("created_at", T))

TABLES = {
    "api_pages": API_PAGES,
    "detail_pages": API_PAGES,
    "sync_runs": SYNC_RUNS,
    "product_catalog": PRODUCT_CATALOG,
    "pending_requests": PENDING_REQUESTS,
    "seller_accounts": SELLER_ACCOUNTS,
}

# The unified product record shared by all platforms, keyed by (platform_id, store_id).
PRODUCT_COLUMNS = ["platform_id", "product_name", "barcode", "image_url", "stock", "store_id", "item_id", "rpc"]
CATALOG_KEY = ["platform_id", "store_id"]
CATALOG_COLUMNS = [f.name for f in PRODUCT_CATALOG.fields]
LINEAGE_COLUMNS = ["load_id", "account", "page_id", "fetched_at", "page_no", "pos"]

PRODUCT_TYPES = {
    "platform_id": "string", "product_name": "string", "barcode": "string", "image_url": "string",
    "stock": "bigint", "store_id": "string", "item_id": "bigint", "rpc": "string",
}
