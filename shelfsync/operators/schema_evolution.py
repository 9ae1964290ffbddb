"""Combine differently shaped platform rows into one table schema.

Each platform's normaliser naturally yields only its own columns: Shopee and Lazada
have ``item_id`` but no ``rpc``; Redmart has ``rpc`` but no ``item_id``, image or
stock. They are matched by name; a missing column becomes NULL, a new nullable column
is added to the table schema, and a column whose type differs from the table's is an
error rather than a silent cast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfsync.operators.products import normalized_rows
from shelfsync.platforms import PLATFORMS
from shelfsync.schemas import PRODUCT_COLUMNS, PRODUCT_TYPES

def native_columns(platform: str) -> list[str]:
    """The product columns that a platform has."""
    return [c for c in PRODUCT_COLUMNS if c == "store_id" or c in PLATFORMS[platform].fields]


class SchemaConflict(ValueError):
    """A column arrived with a type other than the table's."""


def evolved_schema(table: StructType, arriving: StructType) -> StructType:
    """``table`` with the columns it lacks added as nullable ones; a type change raises ``SchemaConflict``."""
    fields = {f.name: f for f in table.fields}
    for f in arriving.fields:
        known = fields.setdefault(f.name, StructField(f.name, f.dataType, True))
        if known.dataType.simpleString() != f.dataType.simpleString():
            raise SchemaConflict(f"column {f.name} is {f.dataType.simpleString()}, table has {known.dataType.simpleString()}")
    return StructType(list(fields.values()))


def evolve(frames: list[DataFrame], table_types: dict[str, str]) -> tuple[DataFrame, dict[str, str]]:
    """Union ``frames`` by column name under ``table_types``; returns the rows and the evolved types."""
    schema = StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in table_types.items()))
    for df in frames:
        schema = evolved_schema(schema, df.schema)
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    missing = [F.lit(None).cast(types[c]).alias(c) for c in types if c not in combined.columns]
    return combined.select("*", *missing).select(*types), types


def native_rows(rows: DataFrame, platform: str) -> DataFrame:
    """One platform's unified rows with only the columns that it has, then page_id and pos."""
    return rows.where(F.col("store_id") == platform).select(*native_columns(platform), "page_id", "pos")


def product_rows(pages: DataFrame) -> DataFrame:
    """The unified rows of all platforms, copies of a page counted once."""
    return normalized_rows(pages).dropDuplicates(["page_id", "pos"]).select(*PRODUCT_COLUMNS, "page_id", "pos")


def evolve_schema(pages: DataFrame) -> DataFrame:
    """The platforms' native rows in one schema: the eight product columns, then page_id and pos."""
    rows = product_rows(pages)
    out, _ = evolve([native_rows(rows, p) for p in PLATFORMS], {c: PRODUCT_TYPES[c] for c in PRODUCT_COLUMNS})
    return out.select(*PRODUCT_COLUMNS, "page_id", "pos")
