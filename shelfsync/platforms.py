"""The marketplaces, each described in one place.

A description says how the API reports errors and pages through its lists, where a body keeps its
elements, and how a product element reads as a unified record. ``PLATFORMS`` holds those that every
job knows. Scans, syncs and checks also take descriptions of their own for one job, which
``from_description`` makes from plain JSON.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from shelfsync.functions import json as J
from shelfsync.schemas import PRODUCT_TYPES

#: Columns that hold the parsed body of a page and one element of its list.
BODY, ELEMENT = "_v", "element"


@dataclass(frozen=True)
class Resource:
    """A kind of page: JSON paths of its elements, the stated total, the flag that another page follows
    and the next offset; and the API path that serves it."""

    elements: str
    total: str | None = None
    more: str | None = None
    next_offset: str | None = None
    api_path: str | None = None


@dataclass(frozen=True)
class Errors:
    """Which answers are errors: those whose value ``at`` a path differs from ``success``, a JSON scalar.

    Without ``success``, those where it is there and not empty, zero or false.
    """

    at: str
    success: str | int | bool | None = None
    message: str = "$.message"


@dataclass(frozen=True)
class Platform:
    """``coded`` platforms report success by the ``code`` "0" and may send a lone element in place of a
    list; others set ``error`` on failure and wrap replies in ``response``. ``errors`` replaces the
    code of a coded platform by a rule of its own.

    A product scan pages through ``scanned`` by ``cursor``, ``offset`` or ``number``; products are
    read from ``products``. ``signing`` covers all ``parameters`` or the ``shop``. ``fields`` and the
    SQL texts after it read one product element; a column without a rule is NULL. ``stock_entries``
    lists all places or variants that a product has stock in, as (sku, location_id, stock).
    """

    title: str
    coded: bool
    paging: str
    signing: str
    resources: dict[str, Resource]
    scanned: str
    products: str
    product_id: str
    fields: dict[str, str]
    barcode_source: str = "NULL"
    price: str = "NULL"
    currency: str = "NULL"
    stock_entries: str | None = None
    errors: Errors | None = None


def text(path: str) -> str:
    return J.text(ELEMENT, path)


def integer(path: str) -> str:
    return J.integer(ELEMENT, path)


def _numeric_id(path: str) -> dict[str, str]:
    return {"platform_id": f"coalesce(CAST({integer(path)} AS STRING), {text(path)})", "item_id": integer(path)}


_GTIN = text("$.gtin_code")
_NO_GTIN = f"{_GTIN} IS NULL OR {_GTIN} IN ('', '00')"
_SELLER_STOCK = J.null_safe_size(J.list_only(ELEMENT, "$.stock_info_v2.seller_stock"))


def _stock_entries(path: str, sku: str, location: str, stock: str) -> str:
    return f"transform({J.list_only(ELEMENT, path)}, x -> named_struct('sku', {sku}, 'location_id', {location}, 'stock', {J.integer('x', stock)}))"


_IMAGES = f"try_variant_get({ELEMENT}, '$.skus[0].Images', 'array<string>')"

PLATFORMS: dict[str, Platform] = {
    "shopee": Platform(
        title="Shopee", coded=False, paging="cursor", signing="shop", scanned="item_list", products="item_detail", product_id="$.item_id",
        resources={
            "item_list": Resource("$.response.item", total="$.response.total_count", more="$.response.has_next_page",
                                  next_offset="$.response.next_offset", api_path="/api/v2/product/get_item_list"),
            "item_detail": Resource("$.response.item_list", api_path="/api/v2/product/get_item_base_info"),
            "orders": Resource("$.response.order_list", more="$.response.more", api_path="/api/v2/order/get_order_list"),
            "order_detail": Resource("$.response.order_list", api_path="/api/v2/order/get_order_detail"),
        },
        fields=_numeric_id("$.item_id") | {
            "product_name": text("$.item_name"),
            "barcode": f"CASE WHEN {_NO_GTIN} THEN {text('$.item_sku')} ELSE {_GTIN} END",
            "image_url": text("$.image.image_url_list[0]"),
            "stock": (f"CASE WHEN {_SELLER_STOCK} > 0 THEN {integer('$.stock_info_v2.seller_stock[0].stock')} "
                      f"ELSE {integer('$.stock_info_v2.total_available_stock')} END"),
        },
        barcode_source=f"CASE WHEN {_NO_GTIN} THEN 'sku' ELSE 'gtin' END",
        price=text("$.price_info[0].current_price"), currency=text("$.price_info[0].currency"),
        stock_entries=_stock_entries("$.stock_info_v2.seller_stock", text("$.item_sku"), J.text("x", "$.location_id"), "$.stock")),
    "lazada": Platform(
        title="Lazada", coded=True, paging="offset", signing="parameters", scanned="products", products="products", product_id="$.item_id",
        resources={"products": Resource("$.data.products", total="$.data.total_products", api_path="/products/get")},
        fields=_numeric_id("$.item_id") | {
            "product_name": text("$.attributes.name"),
            "barcode": text("$.skus[0].SellerSku"),
            "image_url": f"get(filter({_IMAGES}, x -> x IS NOT NULL AND x <> ''), 0)",
            "stock": integer("$.skus[0].quantity"),
        },
        barcode_source="'seller_sku'", price=text("$.skus[0].price"),
        stock_entries=_stock_entries("$.skus", J.text("x", "$.SellerSku"), "CAST(NULL AS STRING)", "$.quantity")),
    "redmart": Platform(
        title="Redmart", coded=True, paging="number", signing="parameters", scanned="products", products="products", product_id="$.rpc",
        resources={"products": Resource("$.result.data", total="$.result.total", api_path="/rss/products/get")},
        fields={"platform_id": text("$.rpc"), "product_name": text("$.title"), "barcode": text("$.barcodes[0]"), "rpc": text("$.rpc")},
        barcode_source="'barcodes'", price=text("$.price.value"), currency=text("$.price.currency")),
}


def described(platforms: Mapping[str, Platform] | Iterable[str]) -> dict[str, Platform]:
    """Descriptions by name: those of a mapping as they are, and of built-in platforms for plain names."""
    return dict(platforms) if isinstance(platforms, Mapping) else {name: PLATFORMS[name] for name in platforms}


_PATH = re.compile(r"\$(\.[A-Za-z_]\w*|\[\d+\])*")


def from_description(description: str | dict) -> dict[str, Platform]:
    """A marketplace described as data, a dict or its JSON text, ready to pass as ``platforms``.

    ``name``, ``products`` (path of a page's products) and ``columns`` (catalog column to path within
    a product, ``platform_id`` at least) are required. ``paging`` is ``offset`` (parameters offset and
    limit) or ``number`` (page and pageSize), up to the count at ``total``; ``path`` is the API's. ``errors`` has
    ``at``, ``success`` and ``message`` as in :class:`Errors`; by default a ``code`` other than "0" is one.
    """
    d = json.loads(description) if isinstance(description, str) else description
    errors = Errors(**d["errors"]) if "errors" in d else None
    columns = d["columns"]
    paths = [d["products"], *columns.values(), *([d["total"]] if "total" in d else []), *([errors.at, errors.message] if errors else [])]
    if wrong := [p for p in paths if not _PATH.fullmatch(p)]:
        raise ValueError(f"not a path of plain keys and positions: {wrong}")
    if not re.fullmatch(r"[a-z0-9_]+", d["name"]):
        raise ValueError(f"a platform is named by lower-case letters, digits and underscores, not {d['name']!r}")
    if wrong := set(columns) - (set(PRODUCT_TYPES) - {"store_id"}):
        raise ValueError(f"the catalog has no such columns to fill: {sorted(wrong)}")
    if "platform_id" not in columns or d.get("paging", "offset") not in ("offset", "number"):
        raise ValueError("a description needs a path for platform_id, and paging by offset or number")
    return {d["name"]: Platform(
        title=d.get("title", d["name"]), coded=True, paging=d.get("paging", "offset"), signing="parameters", scanned="products", products="products",
        product_id=columns["platform_id"], errors=errors,
        resources={"products": Resource(d["products"], total=d.get("total"), api_path=d.get("path", "/products"))},
        fields={name: (integer if PRODUCT_TYPES[name] == "bigint" else text)(path) for name, path in columns.items()})}


def having(platforms=PLATFORMS, **wanted) -> list[str]:
    """Names of the platforms with these attributes, such as ``paging="offset"``."""
    return [name for name, p in described(platforms).items() if all(getattr(p, key) == value for key, value in wanted.items())]


def by_platform(rule: Callable[[Platform], str], column: str = "platform", names=PLATFORMS) -> str:
    """SQL for each platform's own ``rule``; NULL for others."""
    return f"(CASE {' '.join(f'''WHEN {column} = '{name}' THEN {rule(p)}''' for name, p in described(names).items())} END)"


def by_page_kind(rule: Callable[[Platform, Resource], str | None], default: str = "NULL", platforms=PLATFORMS) -> str:
    """SQL for each platform's and resource's own ``rule``; ``default`` where it gives None."""
    branches = []
    for name, p in described(platforms).items():
        for resource, r in p.resources.items():
            if (value := rule(p, r)) is not None:
                kind = f" AND resource = '{resource}'" if len(p.resources) > 1 else ""
                branches.append(f"WHEN platform = '{name}'{kind} THEN {value}")
    return f"(CASE {' '.join(branches)} ELSE {default} END)" if branches else default


def elements(p: Platform, r: Resource) -> str:
    """SQL for the list of elements in the parsed body."""
    return (J.as_list if p.coded else J.list_only)(BODY, r.elements)


def own_errors(rule: Callable[[Errors], str], default: str, platforms=PLATFORMS) -> str:
    """SQL for the ``rule`` of platforms that describe their errors themselves; ``default`` for the others."""
    branches = [f"WHEN platform = '{name}' THEN {rule(p.errors)}" for name, p in described(platforms).items() if p.errors]
    return f"(CASE {' '.join(branches)} ELSE {default} END)" if branches else default


def is_error(errors: Errors) -> str:
    """SQL that is true where the parsed body is an error."""
    if errors.success is None:
        return J.truthy(BODY, errors.at)
    wanted = json.dumps(errors.success, ensure_ascii=False).replace("\\", "\\\\").replace("'", "\\'")
    return f"coalesce(to_json({J.sub(BODY, errors.at)}) <> '{wanted}', true)"
