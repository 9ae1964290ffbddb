"""Paging chains: how far each scan got, what it should request next, and what it lost.

A chain is one ``(load_id, resource)``: the pages one scan requested, numbered 1, 2,
... Each page number is represented by its latest landing, picked by an aggregate that
combines before its shuffle. Only the narrow rows that remain, one per page number, meet
by chain to find its first terminal page. The pages table is scanned and parsed once.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions import json as J
from shelfsync.operators.merge import latest_per_key
from shelfsync.operators.pages import V, distinct_pages, with_page_status
from shelfsync.platforms import PLATFORMS, by_platform, described, having

SHOPEE_PAGE_SIZE = 50
OFFSET_PAGE_SIZE = 100
NUMBERED_PAGE_SIZE = 100
CHAIN = ["load_id", "resource"]


def int_param(name: str):
    """A request parameter as an integer; NULL when absent or not an integer."""
    value = F.col("params").getItem(name)
    return F.when(value.rlike(r"^-?[0-9]+$"), F.expr(f"try_cast(params['{name}'] AS BIGINT)"))


def listed_items_sql() -> str:
    """Narrow list of a Shopee id-list page's elements: (pos, item_id, item_status)."""
    items = J.list_only(V, "$.response.item")
    return (f"transform({items}, (e, i) -> named_struct('pos', i, 'item_id', {J.integer('e', '$.item_id')}, "
            f"'item_status', {J.text('e', '$.item_status')}))")


def active_items_sql(items: str) -> str:
    return (f"filter({items}, x -> x.item_id IS NOT NULL AND "
            f"(x.item_status IS NULL OR x.item_status = 'NORMAL'))")


def chain_pages(pages: DataFrame, carry: dict | None = None) -> DataFrame:
    """One representative row per (load_id, resource, page_no), with status and terminal flag.

    ``carry`` maps extra column names to expressions over the status-annotated page
    (for example its parsed elements); they travel with the representative row.
    """
    st = with_page_status(pages).withColumn("offset", int_param("offset"))
    for name, expr in (carry or {}).items():
        st = st.withColumn(name, expr)
    values = ["page_id", "platform", "account", "status", "has_more", "next_offset_value",
              "stated_total", "fetched_at", "offset"] + list(carry or {})
    rep = latest_per_key(st, CHAIN + ["page_no"], values, order=["fetched_at", "page_id"])
    terminal = (F.col("status") != "ok") | F.coalesce(~F.col("has_more"), F.lit(False))
    return rep.withColumn("terminal", terminal)


def truncated_chains(pages: DataFrame, carry: dict | None = None) -> DataFrame:
    """Represented pages up to each chain's first terminal page (all when none is terminal)."""
    rep = chain_pages(pages, carry)
    stop = F.min(F.when(F.col("terminal"), F.col("page_no"))).over(Window.partitionBy(*CHAIN))
    out = rep.withColumn("stop_page", stop).where(
        F.col("stop_page").isNull() | (F.col("page_no") <= F.col("stop_page")))
    return out.withColumn("is_stop", F.coalesce(F.col("page_no") == F.col("stop_page"), F.lit(False)))


def truncate_page_chain(pages: DataFrame) -> DataFrame:
    return truncated_chains(pages).select("page_id", "load_id", "platform", "account", "resource", "page_no",
                                          "status", "is_stop")


def next_offset_column():
    return F.when((F.col("status") == "ok") & F.col("has_more"),
                  F.coalesce(F.col("next_offset_value"), F.col("offset") + F.lit(SHOPEE_PAGE_SIZE)))


def next_cursor_pages(pages: DataFrame) -> DataFrame:
    """For each Shopee id-list page, the offset of the page that should follow it."""
    return _cursor_pages(pages).drop("fetched_at")


def _cursor_pages(pages: DataFrame) -> DataFrame:
    lists = pages.where((F.col("platform") == "shopee") & (F.col("resource") == "item_list"))
    st = with_page_status(lists).withColumn("offset", int_param("offset"))
    out = st.select("page_id", "load_id", "account", "page_no", "offset", next_offset_column().alias("next_offset"), "fetched_at")
    return distinct_pages(out)


def _walk_chain(pdf: pd.DataFrame) -> pd.DataFrame:
    by_offset = {int(r.offset): r for r in pdf.itertuples(index=False)}
    rows, seen, hop, offset = [], set(), 0, 0
    while offset in by_offset and offset not in seen:
        seen.add(offset)
        r = by_offset[offset]
        nxt = None if pd.isna(r.next_offset) else int(r.next_offset)
        ended = nxt is None or nxt not in by_offset or nxt in seen
        rows.append((r.load_id, r.account, hop, int(r.page_id), offset, nxt, ended))
        if ended:
            break
        hop, offset = hop + 1, nxt
    return pd.DataFrame(rows, columns=["load_id", "account", "hop", "page_id", "offset", "next_offset", "ended"])


def follow_cursor_chain(pages: DataFrame) -> DataFrame:
    """Replay each Shopee list scan from offset 0 by following next offsets.

    Each offset of a load is represented by its latest page (ties: higher page_id).
    The walk is sequential within one scan, so it runs per load in ``applyInPandas``
    over narrow rows (offset, next offset, page id): one group is one scan's list
    pages, never a whole table.
    """
    cur = _cursor_pages(pages).where(F.col("offset").isNotNull())
    rep = latest_per_key(cur, ["load_id", "offset"], ["account", "page_id", "next_offset"],
                         order=["fetched_at", "page_id"])
    schema = "load_id string, account string, hop int, page_id bigint, offset bigint, next_offset bigint, ended boolean"
    return rep.groupBy("load_id").applyInPandas(_walk_chain, schema)


def _first_pages(pages: DataFrame, paging: str, platforms) -> DataFrame:
    scanned = reduce(lambda a, b: a | b, [(F.col("platform") == name) & (F.col("resource") == p.scanned)
                                          for name, p in described(platforms).items() if p.paging == paging], F.lit(False))
    scoped = pages.where(scanned & (F.col("page_no") == 1))
    st = with_page_status(scoped, platforms).withColumn("store_param", F.col("params").getItem("storeId"))
    rep = latest_per_key(st, ["load_id"], ["account", "status", "stated_total", "store_param"],
                         order=["fetched_at", "page_id"])
    return rep.where(F.col("status") == "ok").withColumn("total", F.coalesce("stated_total", F.lit(0)))


def plan_offset_pages(pages: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Every offset request a Lazada scan needs, planned from its first page's total."""
    first = _first_pages(pages, "offset", platforms)
    offsets = F.sequence(F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(OFFSET_PAGE_SIZE))
    return first.select("load_id", "account", F.explode(offsets).alias("offset"),
                        F.lit(OFFSET_PAGE_SIZE).cast("bigint").alias("limit"), "total")


def plan_numbered_pages(pages: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Every page-number request a Redmart scan needs; the total is a product count."""
    first = _first_pages(pages, "number", platforms)
    last = F.greatest(F.ceil(F.col("total") / F.lit(NUMBERED_PAGE_SIZE)), F.lit(1)).cast("bigint")
    return first.select("load_id", "account", "store_param", F.explode(F.sequence(F.lit(1).cast("bigint"), last))
                        .alias("page"), F.lit(NUMBERED_PAGE_SIZE).cast("bigint").alias("page_size"), "total")


def page_gaps(pages: DataFrame) -> DataFrame:
    """Page numbers missing below each chain's highest page number."""
    present = pages.groupBy(*CHAIN, "page_no").agg(F.max("account").alias("account"))
    w = Window.partitionBy(*CHAIN).orderBy("page_no")
    prev = present.withColumn("prev", F.coalesce(F.lag("page_no").over(w), F.lit(0)))
    gaps = prev.where(F.col("page_no") - F.col("prev") > 1)
    return gaps.select("load_id", "account", "resource",
                       F.explode(F.sequence(F.col("prev") + 1, F.col("page_no") - 1)).alias("missing_page_no"))


def page_totals(pages: DataFrame) -> DataFrame:
    """Per scan: pages, ok pages, items fetched and the server's stated total."""
    scoped = pages.where(F.col("resource").isin("item_list", "item_detail", "products"))
    st = distinct_pages(with_page_status(scoped).select(
        "page_id", "load_id", "platform", "account", "resource", "status", "n_elements", "stated_total"))
    ok = F.col("status") == "ok"
    return st.groupBy(*CHAIN).agg(
        F.max("platform").alias("platform"), F.max("account").alias("account"),
        F.count(F.lit(1)).alias("pages"), F.count_if(ok).alias("ok_pages"),
        F.coalesce(F.sum(F.when(ok, F.col("n_elements"))), F.lit(0)).cast("bigint").alias("items_fetched"),
        F.max(F.when(ok, F.col("stated_total"))).alias("server_total"),
    ).select("load_id", "platform", "account", "resource", "pages", "ok_pages", "items_fetched", "server_total")


def resume_stopped_scans(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Where each product scan of a stopped run should resume paging.

    ``done_pages`` is the longest run of ok pages 1..p in the scan's truncated chain. A
    stopped run whose scan landed nothing resumes from the start.
    """
    stopped = runs.where((F.col("status") == "STARTED") & (F.col("job_name") != "order_scan")).select(
        "load_id", F.col("account").alias("run_account"), F.col("platform").alias("run_platform")).distinct()
    stopped = stopped.withColumn("resource", F.expr(by_platform(lambda p: f"'{p.scanned}'", "run_platform")))
    scoped = pages.join(stopped.select("load_id", "resource"), CHAIN, "left_semi")
    chain = truncated_chains(scoped).withColumn("next_offset", next_offset_column())
    w = Window.partitionBy(*CHAIN).orderBy("page_no")
    chain = (chain.withColumn("_rn", F.row_number().over(w))
             .withColumn("_bad", F.sum(F.when(F.col("status") != "ok", 1).otherwise(0)).over(w)))
    prefix = (F.col("_rn") == F.col("page_no")) & (F.col("_bad") == 0)
    per = chain.groupBy(*CHAIN).agg(
        F.coalesce(F.max(F.when(prefix, F.col("page_no"))), F.lit(0)).alias("done_pages"),
        F.max_by("next_offset", F.when(prefix, F.col("page_no"))).alias("_next"),
        F.max(F.when((F.col("page_no") == 1) & (F.col("status") == "ok"), F.coalesce("stated_total", F.lit(0)))).alias("first_total"))
    scans = stopped.join(per, CHAIN, "left").select(
        "load_id", F.col("run_account").alias("account"), F.col("run_platform").alias("platform"), "resource",
        F.coalesce("done_pages", F.lit(0)).alias("done_pages"), "first_total", "_next")
    last_next = F.col("_next")
    by_cursor, by_offset, by_number = (F.col("platform").isin(*having(paging=kind)) for kind in ("cursor", "offset", "number"))
    done_items = F.col("done_pages") * F.lit(OFFSET_PAGE_SIZE)
    complete = F.when(by_cursor, (F.col("done_pages") > 0) & last_next.isNull()).otherwise(
        F.coalesce(done_items >= F.col("first_total"), F.lit(False)))
    resume_offset = F.when(by_cursor, F.when(F.col("done_pages") == 0, F.lit(0).cast("bigint")).otherwise(last_next)) \
        .when(by_offset, done_items)
    resume_page = F.when(by_number, F.col("done_pages") + 1)
    return scans.where(~complete).select(
        "load_id", "account", "platform", "resource", F.col("done_pages").cast("bigint").alias("done_pages"),
        resume_offset.cast("bigint").alias("resume_offset"), resume_page.cast("bigint").alias("resume_page"))
