"""Streams fed in landing order and restarted from their checkpoints equal the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfsync.functions.time import utc_hour
from shelfsync.operators import history, orders, pages as page_ops, products
from shelfsync.sinks import parquet as sink
from shelfsync.sources.tables import read_table
from shelfsync.streaming import jobs as streams
from tests.compare import assert_same, spark_rows

N_FILES = 6


@pytest.fixture(scope="module")
def landing(sf0001):
    """The pages table cut into files in landing order; the first half is visible at first."""
    table = pq.read_table(os.path.join(sf0001, "api_pages.parquet")).sort_by([("landed_at", "ascending")])
    first, rest = tempfile.mkdtemp(prefix="pages-first-"), tempfile.mkdtemp(prefix="pages-rest-")
    step = -(-table.num_rows // N_FILES)
    for i in range(N_FILES):
        folder = first if i < N_FILES // 2 else rest
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return first, rest


def _run_in_two_legs(spark, landing, start):
    first, rest = landing
    live = tempfile.mkdtemp(prefix="pages-live-")
    for name in sorted(os.listdir(first)):
        os.link(os.path.join(first, name), os.path.join(live, name))
    out = tempfile.mkdtemp(prefix="stream-out-")
    start(streams.page_stream(spark, live, file_glob="*.parquet", max_files_per_trigger=1), out)
    for name in sorted(os.listdir(rest)):
        os.link(os.path.join(rest, name), os.path.join(live, name))
    start(streams.page_stream(spark, live, file_glob="*.parquet", max_files_per_trigger=1), out)
    return out


def test_quarantine_stream(spark, sf0001, landing):
    out = _run_in_two_legs(spark, landing, streams.run_quarantine)
    got = sink.read(spark, f"{out}/quarantine").select(*page_ops.QUARANTINE_COLUMNS)
    want = page_ops.quarantine_bad_pages(read_table(spark, sf0001, "api_pages"))
    cols = page_ops.QUARANTINE_COLUMNS
    assert_same(spark_rows(got, cols), spark_rows(want, cols), "stream_quarantine")


def test_page_health_stream(spark, sf0001, landing):
    out = _run_in_two_legs(spark, landing, streams.run_page_health)
    got = sink.read(spark, f"{out}/page_health").select(*streams.HEALTH_COLUMNS)
    st = page_ops.classify_pages(read_table(spark, sf0001, "api_pages"))
    want = st.groupBy("account", utc_hour(F.col("fetched_at")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("status") != "ok").alias("failed"))
    assert_same(spark_rows(got, streams.HEALTH_COLUMNS), spark_rows(want, streams.HEALTH_COLUMNS), "page_health")


def test_order_status_stream(spark, sf0001, landing):
    out = _run_in_two_legs(spark, landing, streams.run_order_status)
    got = sink.read(spark, f"{out}/orders")
    want = orders.latest_order_status(orders.order_observations(read_table(spark, sf0001, "api_pages")))
    assert_same(spark_rows(got, streams.ORDER_COLUMNS), spark_rows(want, streams.ORDER_COLUMNS), "orders")


def test_stock_alert_stream(spark, sf0001, landing):
    out = _run_in_two_legs(spark, landing, streams.run_stock_alerts)
    got = streams.stock_alerts(spark, out)
    hist = history.stock_history(products.observations(read_table(spark, sf0001, "api_pages")))
    want = hist.where((F.col("stock") == 0) & ~F.col("prev_stock").eqNullSafe(F.lit(0)))
    cols = streams.ALERT_COLUMNS
    assert_same(spark_rows(got, cols), spark_rows(want, cols), "stock_alerts")


def test_bounded_copy_state_gives_same_quarantine(spark, sf0001, landing):
    out = _run_in_two_legs(spark, landing, lambda s, o: streams.run_quarantine(s, o, copies_within="3650 days"))
    got = sink.read(spark, f"{out}/quarantine").select(*page_ops.QUARANTINE_COLUMNS)
    want = page_ops.quarantine_bad_pages(read_table(spark, sf0001, "api_pages"))
    cols = page_ops.QUARANTINE_COLUMNS
    assert_same(spark_rows(got, cols), spark_rows(want, cols), "bounded quarantine")
