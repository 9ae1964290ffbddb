"""Laws of the merge and batching operators over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfsync.operators import merge, scans
from shelfsync.schemas import PRODUCT_CATALOG
from tests.pages_builder import page, pages_df

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2026, 4, 1)

keys = st.sampled_from(["1", "2", "3", "01", " 1", "A", None])
stores = st.sampled_from(["shopee", "lazada", "redmart"])
stocks = st.one_of(st.none(), st.integers(0, 5))
candidate = st.tuples(keys, stores, stocks, st.integers(0, 3), st.integers(1, 3), st.integers(0, 4))
catalog_row = st.tuples(st.sampled_from(["1", "2", "9", "None"]), stores, stocks)


def _catalog(spark, rows):
    df = spark.createDataFrame(rows, "platform_id string, store_id string, stock bigint")
    df = df.dropDuplicates(["platform_id", "store_id"])
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit("OLD" if f.name == "load_id" else None)
                       .cast(f.dataType).alias(f.name) for f in PRODUCT_CATALOG.fields])


def _page_id(store, minute, page_no):
    """A page belongs to one platform, so its id encodes the platform."""
    return 1000 * ["shopee", "lazada", "redmart"].index(store) + 100 * minute + page_no


def _candidates(spark, rows):
    data = [(k, s, v, f"L{m}", T0 + dt.timedelta(minutes=m), p, pos, _page_id(s, m, p),
             T0 + dt.timedelta(minutes=m, seconds=5)) for k, s, v, m, p, pos in rows]
    df = spark.createDataFrame(data, "platform_id string, store_id string, stock bigint, load_id string, "
                                     "fetched_at timestamp, page_no bigint, pos int, page_id bigint, landed_at timestamp")
    for c, kind in [("product_name", "string"), ("barcode", "string"), ("image_url", "string"),
                    ("item_id", "bigint"), ("rpc", "string")]:
        df = df.withColumn(c, F.lit(None).cast(kind))
    return df


def _rows(df):
    return sorted((r.platform_id, r.store_id, r.stock, r.load_id, r.loaded_at) for r in df.collect())


@SETTINGS
@given(st.lists(catalog_row, max_size=6), st.lists(candidate, max_size=10), st.sampled_from(["shopee", "lazada"]))
def test_merge_laws(spark, cat_rows, cand_rows, untouched):
    # One element per (platform, page, position), as in landed pages.
    cand_rows = list({(s, m, p, pos): (k, s, v, m, p, pos) for k, s, v, m, p, pos in reversed(cand_rows)}.values())
    cat = _catalog(spark, cat_rows)
    cand_all = _candidates(spark, cand_rows)
    cand = cand_all.where(F.col("store_id") != untouched)
    accepted, _ = merge.reject_null_ids(cand)
    once = merge.merge_latest(cat, merge.as_candidates(accepted)).select(*PRODUCT_CATALOG.names)
    twice = merge.merge_latest(once, merge.as_candidates(accepted)).select(*PRODUCT_CATALOG.names)
    got = _rows(once)
    assert got == _rows(twice)
    assert len({(p, s) for p, s, _, _, _ in got}) == len(got)
    before = {row for row in _rows(cat) if row[1] == untouched}
    assert {r for r in got if r[1] == untouched} == before
    shuffled = merge.merge_latest(cat.repartition(3), merge.as_candidates(accepted.repartition(4)))
    assert _rows(shuffled.select(*PRODUCT_CATALOG.names)) == got
    # Each key's winner is its latest candidate by (fetched_at, page_no, pos).
    latest = {}
    for k, s, v, m, p, pos in cand_rows:
        if k is None or s == untouched:
            continue
        order = (m, p, pos, _page_id(s, m, p))
        if (k, s) not in latest or order > latest[(k, s)][0]:
            latest[(k, s)] = (order, v, f"L{m}")
    for (k, s), (order, v, lid) in latest.items():
        assert (k, s, v, lid, T0 + dt.timedelta(minutes=order[0], seconds=5)) in got


@SETTINGS
@given(st.lists(st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["NORMAL", "UNLIST", None])),
                         max_size=60), min_size=1, max_size=4))
def test_batches_hold_each_listed_id_once(spark, pages_items):
    rows = []
    for k, items in enumerate(pages_items):
        body = {"error": "", "response": {"item": [{"item_id": i, "item_status": s} for i, s in items],
                                          "has_next_page": k < len(pages_items) - 1}}
        rows.append(page(k + 1, "shopee", "item_list", body, page_no=k + 1, params={"offset": str(50 * k)}))
    listed = [i for items in pages_items for i, s in items if s in ("NORMAL", None)]
    got = sorted(scans.batch_item_ids(pages_df(spark, rows)).collect(), key=lambda r: r.batch_no)
    assert all(0 < r.n_ids <= 50 for r in got)
    assert [int(x) for r in got for x in r.item_id_list.split(",")] == listed
    assert [r.batch_no for r in got] == list(range(len(got)))
