"""Shopee orders seen in landed order-list pages: current status, daily counts, transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions import json as J
from shelfsync.functions.time import utc_date
from shelfsync.operators.pages import V, with_page_status

ORDER_OBSERVATION_ORDER = ["fetched_at", "page_id", "pos"]


def order_rows(pages: DataFrame) -> DataFrame:
    """One row per order element of each ok Shopee orders page (copies of a page not removed)."""
    scoped = pages.where((F.col("platform") == "shopee") & (F.col("resource") == "orders"))
    st = with_page_status(scoped).where(F.col("status") == "ok")
    elements = F.expr(
        f"transform({J.list_only(V, '$.response.order_list')}, (e, i) -> named_struct('pos', i, "
        f"'order_sn', {J.text('e', '$.order_sn')}, 'order_status', {J.text('e', '$.order_status')}, "
        f"'create_time', {J.integer('e', '$.create_time')}))")
    rows = st.select("page_id", "account", "fetched_at", F.explode(elements).alias("x")).select(
        "page_id", "account", "fetched_at", F.col("x.pos").cast("int").alias("pos"),
        F.col("x.order_sn").alias("order_sn"), F.col("x.order_status").alias("order_status"),
        F.timestamp_seconds(F.col("x.create_time")).alias("create_time"))
    return rows.where(F.col("order_sn").isNotNull())


def order_observations(pages: DataFrame) -> DataFrame:
    """Order rows with copies of a page counted once (removed on the even key page_id, pos)."""
    return order_rows(pages).dropDuplicates(["page_id", "pos"])


def latest_order_status(obs: DataFrame) -> DataFrame:
    """Per order: the current observation's values, first and last sighting, and sightings."""
    cur = F.max_by(F.struct("account", "order_status", "create_time", F.col("fetched_at").alias("seen_at")),
                   F.struct(*ORDER_OBSERVATION_ORDER))
    agg = obs.groupBy("order_sn").agg(cur.alias("c"), F.min("fetched_at").alias("first_seen"),
                                      F.max("fetched_at").alias("last_seen"),
                                      F.count(F.lit(1)).alias("observations"))
    return agg.select("order_sn", "c.account", "c.order_status", "c.create_time", "first_seen", "last_seen",
                      "observations", F.col("c.seen_at").alias("seen_at"))


def daily_order_counts(latest: DataFrame) -> DataFrame:
    """Orders per account, UTC creation day (NULL when unknown) and current status; ``latest`` has each order once."""
    return (latest.withColumn("day", utc_date(F.col("create_time")))
            .groupBy("account", "day", "order_status").agg(F.count(F.lit(1)).alias("orders")))


def order_status_transitions(obs: DataFrame) -> DataFrame:
    """Counts of consecutive observations of one order whose status changed."""
    w = Window.partitionBy("order_sn").orderBy(*ORDER_OBSERVATION_ORDER)
    df = obs.withColumn("_rn", F.row_number().over(w)).withColumn("from_status", F.lag("order_status").over(w))
    moves = df.where((F.col("_rn") > 1) & ~F.col("from_status").eqNullSafe(F.col("order_status")))
    return moves.groupBy("from_status", F.col("order_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_sn").alias("orders"))


def scan_shopee_orders(latest: DataFrame, accounts=None, order_status: str | None = None,
                       time_from: int | None = None, time_to: int | None = None) -> DataFrame:
    """Orders whose current observation matches the accounts, status and [time_from, time_to)."""
    df = latest
    if accounts is not None:
        df = df.where(F.col("account").isin(*accounts))
    if order_status is not None:
        df = df.where(F.col("order_status") == F.lit(order_status))
    secs = F.unix_seconds(F.col("create_time"))
    if time_from is not None:
        df = df.where(secs >= F.lit(int(time_from)))
    if time_to is not None:
        df = df.where(secs < F.lit(int(time_to)))
    if time_from is not None or time_to is not None:
        df = df.where(F.col("create_time").isNotNull())
    return df.select("account", "order_sn", "order_status", "create_time", "seen_at")
