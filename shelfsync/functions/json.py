"""Column helpers over Spark VARIANT values parsed from API response bodies.

Marketplace responses are loose JSON: numbers may arrive quoted, a list may arrive as
a lone object, and an explicit ``null`` differs from an absent key. These helpers
state those rules once, as SQL expressions, so every operator reads a body the same
way. ``v`` is always the SQL text of a VARIANT-typed expression.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def parse_body(body: str = "body") -> Column:
    """The body as a VARIANT; NULL when it is not valid JSON (HTML, empty, plain text).

    A key may repeat within an object, and its last value counts. Spark reads the rule from the
    session when it plans the query, so it is set here and not left to the caller's settings.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.expr(f"try_parse_json({body})")


def too_large(body: str = "body") -> Column:
    """True for valid JSON that has no VARIANT because it is larger than Spark allows one to be."""
    return (F.octet_length(body) > 16 << 20) & F.get_json_object(body, "$").isNotNull()


def is_json_object_text(body: str = "body") -> Column:
    """True when the raw text starts, after JSON white space, with an object brace."""
    return F.col(body).rlike(r"^[ \t\n\r]*\{")


def sub(v: str, path: str) -> str:
    """SQL for the value at ``path`` as a VARIANT: NULL when absent, a variant null when null."""
    return f"try_variant_get({v}, '{path}', 'variant')"


def text(v: str, path: str = "$") -> str:
    """SQL for the value at ``path`` as text: strings unchanged, numbers as their digits."""
    return f"try_variant_get({v}, '{path}', 'string')"


def integer(v: str, path: str = "$") -> str:
    """SQL for an integer value, quoted or not; NULL when absent or not an integer."""
    t = text(v, path)
    return f"(CASE WHEN {t} RLIKE '^-?[0-9]+$' THEN try_cast({t} AS BIGINT) END)"


def number(v: str, path: str = "$") -> str:
    """SQL for a decimal number, quoted or not; NULL when absent or not a number."""
    t = text(v, path)
    return f"(CASE WHEN trim({t}) RLIKE '^[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?$' THEN try_cast(trim({t}) AS DOUBLE) END)"


def is_true(v: str, path: str) -> str:
    """SQL that is true only for a JSON ``true`` at ``path``."""
    s = sub(v, path)
    return f"coalesce(schema_of_variant({s}) = 'BOOLEAN' AND try_variant_get({s}, '$', 'boolean'), false)"


def is_object(v: str, path: str) -> str:
    """SQL that is true when ``path`` holds a JSON object (cheap: looks at no fields)."""
    return f"(try_variant_get({v}, '{path}', 'struct<__probe: variant>') IS NOT NULL)"


def present_not_null(v: str, path: str) -> str:
    s = sub(v, path)
    return f"({s} IS NOT NULL AND NOT is_variant_null({s}))"


def as_list(v: str, path: str) -> str:
    """SQL for the elements at ``path``: a list as is, a lone non-null value as one element."""
    s = sub(v, path)
    arr = f"try_variant_get({v}, '{path}', 'array<variant>')"
    return (f"(CASE WHEN {arr} IS NOT NULL THEN {arr} "
            f"WHEN {s} IS NOT NULL AND NOT is_variant_null({s}) THEN array({s}) END)")


def list_only(v: str, path: str) -> str:
    """SQL for the elements at ``path`` when it holds a list; NULL otherwise."""
    return f"try_variant_get({v}, '{path}', 'array<variant>')"


def truthy(v: str, path: str) -> str:
    """SQL for the truth value of ``path``: false for absent, null, false, 0, '', [] and {}."""
    s = sub(v, path)
    t = f"schema_of_variant({s})"
    return (
        f"(CASE WHEN {s} IS NULL OR is_variant_null({s}) THEN false "
        f"WHEN {t} = 'STRING' THEN try_variant_get({s}, '$', 'string') <> '' "
        f"WHEN {t} = 'BOOLEAN' THEN try_variant_get({s}, '$', 'boolean') "
        f"WHEN {t} LIKE 'ARRAY%' THEN size(try_variant_get({s}, '$', 'array<variant>')) > 0 "
        f"WHEN {t} LIKE 'OBJECT%' THEN {t} <> 'OBJECT<>' "
        f"ELSE coalesce(try_variant_get({s}, '$', 'double') <> 0, true) END)"
    )


def message_or_default(v: str, path: str, default: str = "Unknown error") -> str:
    """SQL for a message: its text, NULL for an explicit null, ``default`` when absent."""
    s = sub(v, path)
    return (f"(CASE WHEN {s} IS NULL THEN '{default}' WHEN is_variant_null({s}) THEN NULL "
            f"ELSE try_variant_get({s}, '$', 'string') END)")


def null_safe_size(arr_sql: str) -> str:
    return f"(CASE WHEN {arr_sql} IS NULL THEN 0 ELSE size({arr_sql}) END)"
