"""Classify landed API pages.

Every landed page gets one status: ``transport_error`` (no response), ``malformed``
(the body is not a JSON object), ``api_error`` (the API reported an error),
``ok`` (the payload is there) or ``unexpected`` (a well-formed reply without payload).
Some platforms signal errors with a truthy ``error`` field, others with a ``code`` that
is anything but the string ``"0"``. The body is parsed once per row into a
VARIANT, and every later field lookup reads that value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions import json as J
from shelfsync.platforms import BODY, PLATFORMS, by_page_kind, elements, having, is_error, own_errors

V = BODY

STATUSES = ["ok", "api_error", "malformed", "unexpected", "transport_error"]


def with_page_status(pages: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Add ``status``, ``error_code``, ``error_message``, ``n_elements`` and the paging fields.

    A per-row projection with no shuffle. Also adds ``_v`` (the parsed body) for
    operators that read the payload; drop it before output. ``platforms`` are names of built-in
    platforms or descriptions by name.
    """
    # The parse is a generator output so that filters on status, which the optimizer
    # pushes below projections, refer to the parsed value instead of re-parsing the body.
    # A valid body that is too large to parse stops the job: its products must not vanish as a malformed page.
    failed = F.raise_error(F.format_string("the body of page %s is too large to parse", F.col("page_id"))).cast("variant")
    parsed = F.array(F.when(J.is_json_object_text("body"), F.coalesce(J.parse_body("body"), F.when(J.too_large("body"), failed))))
    df = pages.select("*", F.explode(parsed).alias(V))
    malformed = f"({V} IS NULL)"
    names = ", ".join(f"'{name}'" for name in having(platforms, coded=False))
    flagged = f"platform IN ({names})" if names else "false"
    flagged_error = J.truthy(V, "$.error")
    code = J.sub(V, "$.code")
    coded_error = (f"({code} IS NOT NULL AND NOT coalesce(schema_of_variant({code}) = 'STRING' "
                   f"AND {J.text(code)} = '0', false))")
    coded_error = own_errors(is_error, coded_error, platforms)
    flagged_ok = J.is_object(V, "$.response")
    coded_ok = by_page_kind(lambda p, r: J.present_not_null(V, r.elements) if p.coded else None, platforms=platforms)
    status = (
        "CASE WHEN body IS NULL THEN 'transport_error' "
        f"WHEN {malformed} THEN 'malformed' "
        f"WHEN {flagged} THEN (CASE WHEN {flagged_error} THEN 'api_error' "
        f"  WHEN {flagged_ok} THEN 'ok' ELSE 'unexpected' END) "
        f"WHEN {coded_error} THEN 'api_error' "
        f"WHEN coalesce({coded_ok}, false) THEN 'ok' ELSE 'unexpected' END"
    )
    df = df.withColumn("status", F.expr(status))
    code_text = f"CASE WHEN is_variant_null({code}) THEN NULL ELSE {J.text(code)} END"
    error_code = (
        "CASE WHEN status <> 'api_error' THEN NULL "
        f"WHEN {flagged} THEN {J.text(V, '$.error')} "
        f"ELSE {own_errors(lambda e: J.text(V, e.at), code_text, platforms)} END"
    )
    error_message = (
        f"CASE WHEN status = 'api_error' THEN {own_errors(lambda e: J.message_or_default(V, e.message), J.message_or_default(V, '$.message'), platforms)} "
        "WHEN status = 'transport_error' THEN transport_error END"
    )
    n_elements = f"CASE WHEN status <> 'ok' THEN 0 ELSE {by_page_kind(lambda p, r: J.null_safe_size(elements(p, r)), '0', platforms)} END"
    return (
        df.withColumn("error_code", F.expr(error_code))
        .withColumn("error_message", F.expr(error_message))
        .withColumn("n_elements", F.expr(n_elements).cast("int"))
        .withColumn("has_more", F.expr(by_page_kind(lambda p, r: r.more and J.is_true(V, r.more), platforms=platforms)).cast("boolean"))
        .withColumn("next_offset_value", F.expr(by_page_kind(lambda p, r: r.next_offset and J.integer(V, r.next_offset), platforms=platforms)).cast("bigint"))
        .withColumn("stated_total", F.expr(by_page_kind(lambda p, r: r.total and J.integer(V, r.total), platforms=platforms)).cast("bigint"))
    )


def payload_elements(df: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Explode the payload of ok pages into ``pos`` (0-based) and ``element`` (VARIANT).

    Where replies carry a code, a lone object counts as a one-element list; elsewhere
    payloads must be lists. ``df`` must come from :func:`with_page_status`.
    """
    return (df.where(F.col("status") == "ok")
            .select("*", F.posexplode(F.expr(by_page_kind(elements, platforms=platforms))).alias("pos", "element")))


def distinct_pages(df: DataFrame) -> DataFrame:
    """One row per page_id: landed copies of a page are identical, so any one stands for all."""
    return df.dropDuplicates(["page_id"])


CLASSIFY_COLUMNS = ["page_id", "load_id", "platform", "account", "resource", "page_no", "status",
                    "error_code", "error_message", "n_elements"]


def classify_pages(pages: DataFrame) -> DataFrame:
    """Every distinct page of every platform with its status and error details."""
    return distinct_pages(with_page_status(pages).select(*CLASSIFY_COLUMNS, "fetched_at"))


def classify_shopee_pages(pages: DataFrame) -> DataFrame:
    """Distinct Shopee pages with status, error details and element count."""
    df = with_page_status(pages.where(F.col("platform") == "shopee"))
    return distinct_pages(df.select("page_id", "load_id", "account", "resource", "page_no", "status",
                                    "error_code", "error_message", "n_elements"))


def classify_coded_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages of the platforms that report a ``code``, with status, error details and element count."""
    df = with_page_status(pages.where(F.col("platform").isin(*having(coded=True))))
    return distinct_pages(df.select("page_id", "load_id", "platform", "account", "page_no", "status",
                                    "error_code", "error_message", "n_elements"))


QUARANTINE_COLUMNS = ["page_id", "load_id", "platform", "account", "resource", "page_no", "fetched_at",
                      "status", "error_code", "error_message", "body"]


def classified_with_body(pages: DataFrame) -> DataFrame:
    """Every distinct page with all its columns plus status and error details."""
    return distinct_pages(with_page_status(pages).drop(V))


def split_classified(classified: DataFrame, page_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine) from :func:`classified_with_body`: ok pages unchanged, failed ones with reasons."""
    good = classified.where(F.col("status") == "ok").select(*page_columns)
    bad = classified.where(F.col("status") != "ok").select(*QUARANTINE_COLUMNS)
    return good, bad


def split_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine): ok pages unchanged, and failed pages with their reason and body.

    Together they hold every distinct page exactly once.
    """
    return split_classified(classified_with_body(pages), pages.columns)


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    return split_pages(pages)[1]
