"""Sync runs: load summaries, freshness per account, durations, late pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.functions import json as J
from shelfsync.functions.time import seconds_between
from shelfsync.operators.pages import distinct_pages, with_page_status
from shelfsync.platforms import by_page_kind, elements

LOAD_SUMMARY_COLUMNS = ["load_id", "platform", "account", "status", "table_name", "pages", "pages_failed",
                        "rows_loaded", "rows_rejected"]


def page_counts(pages: DataFrame) -> DataFrame:
    """Each landed page's load and status, and how many products with and without an id it holds."""
    def count(test: str) -> Column:
        sizes = by_page_kind(lambda p, r: f"size(filter({elements(p, r)}, x -> {J.text('x', p.product_id)} {test}))" if r is p.resources[p.products] else None, "0")
        return F.expr(f"CASE WHEN status <> 'ok' THEN 0 ELSE {sizes} END")

    return with_page_status(pages).select("page_id", "load_id", "status", count("IS NOT NULL").alias("n_loaded"), count("IS NULL").alias("n_rejected"))


def counts_per_load(counted: DataFrame) -> DataFrame:
    """Pages, failed pages, and products with and without an id per load, from distinct pages."""
    return counted.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("status") != "ok").alias("pages_failed"),
        F.sum(F.greatest("n_loaded", F.lit(0))).alias("rows_loaded"), F.sum(F.greatest("n_rejected", F.lit(0))).alias("rows_rejected"))


def load_counts(status: DataFrame, rows: DataFrame) -> DataFrame:
    """Per load counts from distinct page statuses and distinct unified rows."""
    per_page = status.groupBy("load_id").agg(F.count(F.lit(1)).alias("pages"),
                                             F.count_if(F.col("status") != "ok").alias("pages_failed"))
    per_row = rows.groupBy("load_id").agg(F.count_if(F.col("platform_id").isNotNull()).alias("rows_loaded"),
                                          F.count_if(F.col("platform_id").isNull()).alias("rows_rejected"))
    return per_page.join(per_row, "load_id", "full")


def load_summary(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per product load in sync_runs, with page and row counts (0 when none)."""
    return summarize_loads(runs, counts_per_load(distinct_pages(page_counts(pages))))


def summarize_loads(runs: DataFrame, counts: DataFrame) -> DataFrame:
    loads = runs.where(F.col("job_name") != "order_scan").select("load_id", "platform", "account", "status")
    out = loads.join(counts, "load_id", "left")
    return out.select("load_id", "platform", "account", "status", F.lit("products").alias("table_name"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["pages", "pages_failed", "rows_loaded", "rows_rejected"]])


def load_freshness(accounts: DataFrame, runs: DataFrame, as_of: Column) -> DataFrame:
    """Every seller account's last successful product sync up to ``as_of``, and failures since."""
    ok = runs.where((F.col("status") == "SUCCESS") & (F.col("job_name") != "order_scan")
                    & (F.col("started_at") <= as_of))
    last = ok.groupBy("account").agg(F.max_by(F.struct("load_id", "finished_at"),
                                              F.struct("finished_at", "load_id")).alias("l"))
    last = last.select("account", F.col("l.load_id").alias("last_load_id"),
                       F.col("l.finished_at").alias("last_success_at"))
    acc = accounts.select("account", "platform", "active").join(last, "account", "left")
    bad = runs.where(F.col("status").isin("FAILURE", "STARTED") & (F.col("started_at") <= as_of)).select(
        "account", F.col("started_at").alias("bad_at"))
    fails = acc.select("account", "last_success_at").join(bad, "account").where(
        F.col("last_success_at").isNull() | (F.col("bad_at") > F.col("last_success_at"))).groupBy(
        "account").agg(F.count(F.lit(1)).alias("failed_since"))
    out = acc.join(fails, "account", "left")
    return out.select("account", "platform", "active", "last_load_id", "last_success_at",
                      (seconds_between(F.col("last_success_at"), as_of) / F.lit(3600.0)).alias("hours_since"),
                      F.coalesce("failed_since", F.lit(0)).cast("bigint").alias("failed_since"))


def sync_run_durations(runs: DataFrame) -> DataFrame:
    secs = seconds_between(F.col("started_at"), F.col("finished_at"))
    delay = seconds_between(F.col("scheduled_at"), F.col("started_at"))
    return runs.groupBy("job_name", "trigger").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("status") == "FAILURE").alias("failed"),
        F.count_if(F.col("status") == "STARTED").alias("stopped"),
        F.avg(secs).alias("avg_seconds"), F.floor(F.max(secs)).cast("bigint").alias("max_seconds"),
        F.avg(delay).alias("start_delay_avg"))


def late_pages(pages: DataFrame, runs: DataFrame, min_delay: int = 3600) -> DataFrame:
    """Distinct pages landed at least ``min_delay`` seconds after they were fetched."""
    micros = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    late = distinct_pages(pages.where(micros >= F.lit(int(min_delay) * 1_000_000)).select(
        "page_id", "load_id", "account", "resource", "page_no", "fetched_at", "landed_at"))
    ends = runs.groupBy("load_id").agg(F.max("finished_at").alias("finished_at"))
    out = late.join(ends, "load_id", "left")
    return out.select("page_id", "load_id", "account", "resource", "page_no", "fetched_at", "landed_at",
                      F.floor((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000))
                      .cast("bigint").alias("delay_seconds"),
                      F.coalesce(F.col("finished_at") < F.col("landed_at"), F.lit(False)).alias("after_run_end"))
