"""Fetch health: daily status counts, API error catalogue, duplicate and late landings, call rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.time import seconds_between, utc_date, utc_hour
from shelfsync.operators.pages import STATUSES, distinct_pages, with_page_status


def page_error_summary(pages: DataFrame) -> DataFrame:
    """Pages by status per (platform, account, UTC day), with the failure rate."""
    st = distinct_pages(with_page_status(pages).select("page_id", "platform", "account", "fetched_at", "status"))
    agg = st.groupBy("platform", "account", utc_date(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("pages"), *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    return agg.withColumn("failure_rate", (F.col("pages") - F.col("ok")) / F.col("pages")).select(
        "platform", "account", "day", "pages", *STATUSES, "failure_rate")


def api_error_messages(pages: DataFrame) -> DataFrame:
    """Distinct API and transport errors with their frequency, reach and first and last sighting."""
    st = distinct_pages(with_page_status(pages).select(
        "page_id", "platform", "account", "fetched_at", "status", "error_code", "error_message"))
    err = st.where(F.col("status").isin("api_error", "transport_error"))
    return err.groupBy("platform", "status", "error_code", "error_message").agg(
        F.count(F.lit(1)).alias("pages"), F.count_distinct("account").alias("accounts"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))


def duplicate_page_landings(pages: DataFrame) -> DataFrame:
    """(load, resource, page_no) groups landed more than once, and whether the copies differ.

    Bodies are compared by SHA-256 digest, so only 32 bytes per page cross the shuffle.
    """
    digest = F.when(F.col("body").isNotNull(), F.sha2(F.col("body"), 256))
    keyed = pages.select("load_id", "account", "resource", "page_no", "page_id", "fetched_at",
                         digest.alias("digest"), F.col("body").isNull().alias("no_body"))
    agg = keyed.groupBy("load_id", "resource", "page_no").agg(
        F.max("account").alias("account"), F.count(F.lit(1)).alias("landings"),
        F.count_distinct("page_id").alias("page_ids"),
        (F.count_distinct("digest") + F.max(F.col("no_body").cast("int"))).alias("bodies"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
    return agg.where(F.col("landings") > 1).select(
        "load_id", "account", "resource", "page_no", "landings", "page_ids", F.col("bodies").cast("bigint"),
        "first_fetched", "last_fetched")


def request_rate_per_account(pages: DataFrame) -> DataFrame:
    """Calls per account, active hours, and the busiest UTC hour (earliest on ties)."""
    calls = distinct_pages(pages.select("page_id", "account", "platform", "fetched_at"))
    hourly = calls.groupBy("account", utc_hour(F.col("fetched_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.max("platform").alias("platform"))
    busiest = F.min_by(F.struct("hour", "n"), F.struct((-F.col("n")).alias("neg"), "hour"))
    agg = hourly.groupBy("account").agg(
        F.max("platform").alias("platform"), F.sum("n").alias("calls"), F.count(F.lit(1)).alias("active_hours"),
        busiest.alias("b"))
    return agg.select("account", "platform", F.col("calls").cast("bigint"), "active_hours",
                      F.col("b.hour").alias("busiest_hour"), F.col("b.n").alias("busiest_calls"),
                      (F.col("calls") / F.col("active_hours")).alias("avg_per_active_hour"))


def landing_delay_quantiles(pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of landing delay in seconds per (platform, resource)."""
    rows = distinct_pages(pages.select("page_id", "platform", "resource", "fetched_at", "landed_at"))
    delay = seconds_between(F.col("fetched_at"), F.col("landed_at"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("platform", "resource").agg(F.count(F.lit(1)).alias("pages"), q.alias("q"),
                                                   F.max(delay).alias("max_delay"))
    return agg.select("platform", "resource", "pages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"), "max_delay")


def approx_distinct_products(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products per (platform, account) and per platform (account NULL).

    Both levels come from one pass with grouping sets; HyperLogLog sketches merge
    map-side, so a large platform costs no more than a small one.
    """
    agg = obs.groupingSets([["store_id", "account"], ["store_id"]], "store_id", "account").agg(
        F.approx_count_distinct("platform_id", rsd).alias("distinct_products"),
        F.count(F.lit(1)).alias("observations"))
    return agg.select("store_id", "account", F.col("distinct_products").cast("bigint"), "observations")
