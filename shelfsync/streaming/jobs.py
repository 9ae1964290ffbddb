"""Streaming jobs: quarantine, page health, order status, load summary, stock alerts, catalog sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.functions.time import utc_date, utc_hour
from shelfsync.operators import checks, orders, pages as page_ops, runs as run_ops
from shelfsync.operators.pages import with_page_status
from shelfsync.operators.products import OBSERVATION_ORDER, normalized_rows, observations, product_pages
from shelfsync.plans import sync as sync_plan
from shelfsync.platforms import PLATFORMS
from shelfsync.schemas import API_PAGES, CATALOG_KEY
from shelfsync.session import new_work_dir
from shelfsync.sinks import parquet as sink
from shelfsync.sources.tables import is_folder, read_table


def page_stream(spark: SparkSession, folder: str, file_glob: str | None = "api_pages.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages under ``folder`` as a stream, read with the declared schema.

    ``file_glob`` names the table, which may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(API_PAGES)
    if file_glob and is_folder(spark, f"{folder.rstrip('/')}/{file_glob}"):
        folder = f"{folder.rstrip('/')}/{file_glob}"
    elif file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(df: DataFrame, handler, checkpoint: str, output_mode: str = "append", available_now: bool = True,
         processing_time: str | None = None):
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _unique_pages(stream: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Each page_id once.

    By default every page id seen is kept in state, which is exact however late a copy
    re-lands. When copies are known to re-land within a bounded time (``copies_within``,
    for example ``"2 days"``), the state is bounded by a watermark on ``landed_at``.
    """
    if copies_within:
        return stream.withWatermark("landed_at", copies_within).dropDuplicatesWithinWatermark(["page_id"])
    return stream.dropDuplicates(["page_id"])


# Quarantine ----------------------------------------------------------------------------

def run_quarantine(stream: DataFrame, out: str, available_now: bool = True, copies_within: str | None = None):
    """Classify each arriving page once: failed pages go to ``quarantine``, products of ok pages to ``catalog``."""
    spark = stream.sparkSession
    catalog = sync_plan.SyncPaths(out).catalog

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        st = with_page_status(batch)
        bad = st.where(F.col("status") != "ok").select(*page_ops.QUARANTINE_COLUMNS)
        sync_plan.record_page_errors(spark, f"{out}/quarantine", bad)
        rows = normalized_rows(batch).where(F.col("platform_id").isNotNull())
        sync_plan.merge_into_catalog(spark, catalog, rows, newer_wins=True)
        batch.unpersist()

    return _run(_unique_pages(stream, copies_within), handle, f"{out}/_checkpoint", available_now=available_now)


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "stream_quarantine")
    run_quarantine(page_stream(spark, root), out)
    return _read_or_empty(spark, f"{out}/quarantine", page_ops.QUARANTINE_COLUMNS,
                          lambda: page_ops.quarantine_bad_pages(read_table(spark, root, "api_pages").limit(0)))


def _read_or_empty(spark, path, columns, empty):
    """The output table at ``path``, or the empty frame where no batch has written one."""
    if sink.exists(spark, path):
        return sink.read(spark, path).select(*columns)
    return empty().select(*columns)


# Page health ---------------------------------------------------------------------------

HEALTH_COLUMNS = ["account", "window_start", "pages", "failed"]


def run_page_health(stream: DataFrame, out: str, available_now: bool = True, copies_within: str | None = None):
    """Hourly pages and failures per account, updated as pages arrive; late pages count in their hour."""
    spark = stream.sparkSession
    st = with_page_status(_unique_pages(stream, copies_within)).select(
        "account", utc_hour(F.col("fetched_at")).alias("window_start"), (F.col("status") != "ok").alias("bad"))
    agg = st.groupBy("account", "window_start").agg(F.count(F.lit(1)).alias("pages"),
                                                    F.count_if("bad").alias("failed"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", utc_date(F.col("window_start")))
        sink.upsert_by_key(spark, f"{out}/page_health", rows, ["account", "window_start"], ["day"])

    return _run(agg, handle, f"{out}/_checkpoint", "update", available_now)


def stream_page_health(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "stream_page_health")
    run_page_health(page_stream(spark, root), out)
    return _read_or_empty(spark, f"{out}/page_health", HEALTH_COLUMNS,
                          lambda: spark.createDataFrame([], "account string, window_start timestamp, pages bigint, failed bigint"))


# Order status --------------------------------------------------------------------------

ORDER_COLUMNS = ["order_sn", "account", "order_status", "create_time", "first_seen", "last_seen", "observations"]


def run_order_status(stream: DataFrame, out: str, available_now: bool = True, copies_within: str | None = None):
    """Current status per order; the aggregate orders observations by fetch time, not arrival."""
    spark = stream.sparkSession
    latest = orders.latest_order_status(orders.order_rows(_unique_pages(stream, copies_within)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # An order's partition must not change with its values, or an update would leave the old row behind.
        rows = batch.select(*ORDER_COLUMNS).withColumn("order_bucket", sink.bucket("order_sn"))
        sink.upsert_by_key(spark, f"{out}/orders", rows, ["order_sn"], ["order_bucket"])

    return _run(latest, handle, f"{out}/_checkpoint", "update", available_now)


def stream_order_status(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "stream_order_status")
    run_order_status(page_stream(spark, root), out)
    return _read_or_empty(spark, f"{out}/orders", ORDER_COLUMNS, lambda: orders.latest_order_status(
        orders.order_observations(read_table(spark, root, "api_pages").limit(0))).select(*ORDER_COLUMNS))


# Load summary --------------------------------------------------------------------------

def run_load_summary(stream: DataFrame, runs: DataFrame, out: str, available_now: bool = True,
                     copies_within: str | None = None):
    """Running per-load page and row counts, upserted into a loads table as pages arrive."""
    spark = stream.sparkSession
    agg = run_ops.counts_per_load(run_ops.page_counts(_unique_pages(stream, copies_within)))
    loads = runs.where(F.col("job_name") != "order_scan").select("load_id", "platform", "account", "status")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(loads, "load_id").select(
            "load_id", "platform", "account", "status", F.lit("products").alias("table_name"),
            *[F.col(c).cast("bigint").alias(c) for c in ["pages", "pages_failed", "rows_loaded", "rows_rejected"]])
        sync_plan.record_loads(spark, f"{out}/loads", rows)

    return _run(agg, handle, f"{out}/_checkpoint", "update", available_now)


def stream_load_summary(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "stream_load_summary")
    run_load_summary(page_stream(spark, root), read_table(spark, root, "sync_runs"), out)
    return _read_or_empty(spark, f"{out}/loads", run_ops.LOAD_SUMMARY_COLUMNS, lambda: run_ops.load_summary(
        read_table(spark, root, "sync_runs").limit(0), read_table(spark, root, "api_pages").limit(0)))


# Stock alerts --------------------------------------------------------------------------

ALERT_COLUMNS = ["platform_id", "store_id", "fetched_at", "load_id", "page_id", "pos", "prev_stock"]
OBSERVED_STOCK = (f"{', '.join(f'{c} string' for c in CATALOG_KEY)}, fetched_at timestamp, load_id string, page_id bigint, page_no bigint, "
                  "pos int, stock bigint, prev_stock bigint, key_bucket int")


def run_stock_alerts(stream: DataFrame, out: str, available_now: bool = True):
    """Keep every product's observed stock, with the stock observed before it, in a bucketed table.

    A batch recomputes the buckets its products fall in, so a late page corrects what follows it.
    The table is the state: it outlives restarts, and a page that lands again changes nothing.
    """
    spark, path = stream.sparkSession, f"{out}/observed_stock"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not sink.exists(spark, path):
            sink.replace_table(spark, path, spark.createDataFrame([], OBSERVED_STOCK), ["key_bucket"])
        new = observations(batch).withColumn("key_bucket", sink.bucket("platform_id", sink.current(spark, path).buckets))
        new = new.select(*CATALOG_KEY, "fetched_at", "load_id", "page_id", "page_no", "pos", "stock", "key_bucket").persist()
        seen = sink.neighbours(spark, path, new).drop("prev_stock").unionByName(new).dropDuplicates(["page_id", "pos"])
        before = F.lag("stock").over(Window.partitionBy(*CATALOG_KEY).orderBy(*OBSERVATION_ORDER))
        sink.replace_partitions(spark, path, seen.withColumn("prev_stock", before))
        new.unpersist()

    return _run(stream, handle, f"{out}/_checkpoint", available_now=available_now)


def stock_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Each observation of no stock that follows another stock, or none, in the table under ``out``."""
    dropped = (F.col("stock") == 0) & ~F.col("prev_stock").eqNullSafe(F.lit(0))
    return _read_or_empty(spark, f"{out}/observed_stock", ["*"], lambda: spark.createDataFrame([], OBSERVED_STOCK)).where(dropped).select(*ALERT_COLUMNS)


def stream_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "stream_stock_alerts")
    run_stock_alerts(page_stream(spark, root), out)
    return stock_alerts(spark, out)


# Catalog sync ----------------------------------------------------------------------------

def run_catalog_sync(stream: DataFrame, out: str, available_now: bool = True, platforms=PLATFORMS):
    """Merge every micro-batch of pages into the catalog; a late page never replaces a newer version.

    Per batch: non-ok pages go to the error table, rows without an id are rejected,
    the rest are merged by key, one load-summary row is written under the batch id,
    and the six checks run on the merged catalog.
    """
    spark = stream.sparkSession
    paths = sync_plan.SyncPaths(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts, folder = sync_plan.apply_batch(spark, product_pages(batch, platforms), paths, f"batch-{batch_id}",
                                               platforms, newer_wins=True)
        summary = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ["pages", "pages_failed", "rows_loaded", "rows_rejected"]])
        sink.append_batch(summary, f"{out}/batch_loads", "batch_id", batch_id)
        catalog = sync_plan.read_catalog(spark, paths.catalog)
        sink.append_batch(checks.run_checks(catalog), f"{out}/batch_checks", "batch_id", batch_id)
        sink.remove_own(spark, folder)

    return _run(stream, handle, f"{out}/_checkpoint", available_now=available_now)


def stream_sync(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "stream_sync")
    catalog = read_table(spark, root, "product_catalog", missing_ok=True)
    sync_plan.seed_catalog(spark, catalog, sync_plan.SyncPaths(out).catalog, sink.buckets_for(spark, f"{root}/product_catalog.parquet"))
    run_catalog_sync(page_stream(spark, root), out)
    return sync_plan.read_catalog(spark, sync_plan.SyncPaths(out).catalog)
