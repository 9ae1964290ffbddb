"""Unnest product pages and flatten each platform's product into the unified record.

The unified record is ``platform_id, product_name, barcode, image_url, stock,
store_id, item_id, rpc``, keyed by ``(platform_id, store_id)``; ``store_id`` is the
platform name. Each row also carries its lineage: ``load_id, account, page_id,
fetched_at, page_no, pos``. All field rules run as JVM expressions on the VARIANT
element; nothing is evaluated in Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.operators.pages import payload_elements, with_page_status
from shelfsync.platforms import ELEMENT, PLATFORMS, by_platform, described, elements
from shelfsync.schemas import LINEAGE_COLUMNS, PRODUCT_COLUMNS, PRODUCT_TYPES

NORMALIZED_COLUMNS = PRODUCT_COLUMNS + LINEAGE_COLUMNS


def product_pages(pages: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Landed product pages (Shopee item details, Lazada and Redmart products) of ``platforms``."""
    cond = reduce(lambda a, b: a | b, [
        (F.col("platform") == name) & (F.col("resource") == p.products) for name, p in described(platforms).items()])
    return pages.where(cond)


def other_pages(pages: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """The pages of ``platforms`` that hold no products, such as id lists."""
    return pages.where(reduce(lambda a, b: a | b, [
        (F.col("platform") == name) & (F.col("resource") != p.products) for name, p in described(platforms).items()]))


def product_elements(pages: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """One row per payload element of each ok product page (copies of a page not yet removed)."""
    return payload_elements(with_page_status(product_pages(pages, platforms), platforms), platforms)


def unnest_products(pages: DataFrame) -> DataFrame:
    """Each raw product element as JSON text with its page lineage, one row per (page_id, pos)."""
    df = product_elements(pages).select(
        "page_id", "load_id", "platform", "account", "fetched_at", "page_no",
        F.col("pos").cast("int").alias("pos"), F.expr(f"to_json({ELEMENT})").alias("product"))
    return df.dropDuplicates(["page_id", "pos"])


def normalized_rows(pages: DataFrame, platforms=PLATFORMS, missing_id: str | None = None,
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """Unified rows of ``platforms``, one per payload element; copies of a page not yet removed.

    One scan and one parse serve all platforms: each output column is a CASE over the
    page's platform of that platform's field rule. A product without an id has a NULL
    platform_id (and is rejected by merges); ``missing_id`` instead keys all such
    products by that text, as a loader that stringifies a missing id would. ``extra`` adds
    columns taken from the raw element.
    """
    columns = [F.col("platform").alias(name) if name == "store_id" else
               F.expr(by_platform(lambda p: p.fields.get(name, "NULL"), names=platforms)).cast(PRODUCT_TYPES[name]).alias(name)
               for name in PRODUCT_COLUMNS]
    if missing_id is not None:
        columns[0] = F.coalesce(columns[0], F.lit(missing_id)).alias("platform_id")
    return product_elements(pages, platforms).select(
        *columns, F.col("load_id"), F.col("account"), F.col("page_id"), F.col("fetched_at"), F.col("page_no"),
        F.col("pos").cast("int").alias("pos"), F.col("landed_at"),
        *[value.alias(name) for name, value in (extra or {}).items()])


def unified_products_sql(platform: str) -> str:
    """SQL for the unified records of a parsed product page, as an array of structs with their ``pos``."""
    p = PLATFORMS[platform]
    rules = p.fields | {"store_id": f"'{platform}'"}
    fields = ", ".join(f"'{name}', CAST({rules.get(name, 'NULL')} AS {PRODUCT_TYPES[name]})" for name in PRODUCT_COLUMNS)
    return f"transform({elements(p, p.resources[p.products])}, ({ELEMENT}, pos) -> named_struct('pos', pos, {fields}))"


def normalize(pages: DataFrame, platform: str) -> DataFrame:
    """Unified rows of one platform, identical page copies counted once."""
    return normalized_rows(pages, [platform]).dropDuplicates(["page_id", "pos"]).select(*NORMALIZED_COLUMNS)


def normalize_shopee(pages: DataFrame) -> DataFrame:
    return normalize(pages, "shopee")


def normalize_lazada(pages: DataFrame) -> DataFrame:
    return normalize(pages, "lazada")


def normalize_redmart(pages: DataFrame) -> DataFrame:
    return normalize(pages, "redmart")


def observation_rows(pages: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Unified rows with a non-NULL platform_id; copies of a page may still be present.

    Enough for "latest per key" reports: identical copies cannot change a ``max_by``,
    and skipping their removal keeps the key aggregate free to combine map-side.
    """
    return normalized_rows(pages, platforms).where(F.col("platform_id").isNotNull())


def observations(pages: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Unified rows with a non-NULL platform_id, each (page_id, pos) once.

    Copies are removed on (page_id, pos), which spreads evenly whatever the product,
    so a product that appears in a large share of the rows still costs many tasks.
    """
    return observation_rows(pages, platforms).dropDuplicates(["page_id", "pos"])


OBSERVATION_ORDER = ["fetched_at", "page_no", "pos", "page_id"]


def barcode_source_breakdown(pages: DataFrame) -> DataFrame:
    """Per platform and origin of the barcode: products by their last observation, and those with a blank barcode."""
    rows = normalized_rows(pages, extra={"source": F.expr(by_platform(lambda p: p.barcode_source))}).where(F.col("platform_id").isNotNull())
    last = rows.groupBy("platform_id", "store_id").agg(F.max_by(F.struct("source", "barcode"), F.struct(*OBSERVATION_ORDER)).alias("last"))
    return last.groupBy("store_id", F.col("last.source").alias("source")).agg(
        F.count(F.lit(1)).alias("products"), F.count_if(F.coalesce("last.barcode", F.lit("")) == "").alias("blank_barcodes"))


def sku_inventory(pages: DataFrame) -> DataFrame:
    """Each place or variant that a product has stock in, by its last observation, and the product's stock over all of them.

    Entries keep the order of the payload, repeated SKUs too; entry 0 has the stock of the unified record.
    """
    platforms = [name for name, p in PLATFORMS.items() if p.stock_entries]
    rows = normalized_rows(pages, platforms, extra={"entries": F.expr(by_platform(lambda p: p.stock_entries, names=platforms))}).where(F.col("platform_id").isNotNull())
    last = rows.groupBy("platform_id", "store_id").agg(F.max_by(F.struct("entries"), F.struct(*OBSERVATION_ORDER)).alias("last"))
    known = F.filter(F.transform("last.entries", lambda x: x["stock"]), lambda n: n.isNotNull())
    total = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0).cast("long"), lambda a, n: a + n))
    return last.select("platform_id", "store_id", total.alias("product_stock"), F.posexplode("last.entries").alias("entry_no", "x")).select(
        "platform_id", "store_id", "entry_no", "x.sku", "x.location_id", "x.stock", "product_stock")


def price_history(tables: dict[str, DataFrame]) -> DataFrame:
    """Each first or changed price of a product, over the page tables by name, in fetch order.

    A product's observations are ordered by fetch time wherever and whenever they landed. A price
    may be quoted and compares as a number; currencies are kept as they are (Lazada states none).
    """
    price, currency = F.expr(by_platform(lambda p: p.price)), F.expr(by_platform(lambda p: p.currency))
    number = F.when(F.trim("price").rlike(r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"), F.trim("price").try_cast("double"))
    seen = None
    for source, pages in tables.items():
        rows = normalized_rows(pages, extra={"price": price, "currency": currency}).where(F.col("platform_id").isNotNull())
        rows = rows.select(F.lit(source).alias("source"), "page_id", "pos", "platform_id", "store_id", "account", "fetched_at", "page_no",
                           number.alias("price"), "currency").dropDuplicates(["page_id", "pos"])
        seen = rows if seen is None else seen.unionByName(rows)
    order = Window.partitionBy("platform_id", "store_id").orderBy(*OBSERVATION_ORDER, "source")
    seen = seen.select("*", F.row_number().over(order).alias("place"), F.lag("price").over(order).alias("prev_price"), F.lag("currency").over(order).alias("prev_currency"))
    same = F.col("price").eqNullSafe(F.col("prev_price")) & F.col("currency").eqNullSafe(F.col("prev_currency"))
    return seen.where((F.col("place") == 1) | ~same).drop("place", "page_no")
