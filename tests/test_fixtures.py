"""Hand-derived edge cases for classification, normalization, paging, merging, checks and signing."""

import hashlib
import hmac
import json
import os

import pytest
from pyspark.sql import functions as F

from shelfsync.functions.signing import hmac_sha256_hex
from shelfsync.operators import checks, merge, pages, paging, products, scans
from shelfsync.schemas import PRODUCT_CATALOG
from tests.pages_builder import T0, page, pages_df

ENVELOPES = [
    ("shopee", "item_list", '{"error":"","response":{"item":[{"item_id":1},{}],"has_next_page":true,"next_offset":70}}',
     "ok", 2),
    ("shopee", "item_list", '{"response":{"item":[],"has_next_page":true}}', "ok", 0),
    ("shopee", "item_list", '{"response":{"item":[{"item_id":2}]}}', "ok", 1),
    ("shopee", "item_list", '{"error":"error_auth"}', "api_error", 0),
    ("shopee", "item_list", "<html>", "malformed", 0),
    ("shopee", "item_list", "", "malformed", 0),
    ("shopee", "item_list", '{"error":0,"response":[]}', "unexpected", 0),
    ("shopee", "item_list", '{"error":{},"response":{}}', "ok", 0),
    ("shopee", "item_list", '{"error":[1],"response":{}}', "api_error", 0),
    ("lazada", "products", '{"code":"0","data":{"total_products":2,"products":[{"item_id":1},{"item_id":2}]}}', "ok", 2),
    ("lazada", "products", '{"data":{"products":{"item_id":1}}}', "ok", 1),
    ("lazada", "products", '{"code":0,"data":{"products":[{"item_id":1}]}}', "api_error", 0),
    ("lazada", "products", '{"code":null,"data":{"products":[]}}', "api_error", 0),
    ("lazada", "products", '{"code":"0","data":{}}', "unexpected", 0),
    ("redmart", "products", '{"code":"0","result":{"total":"15","data":[{"rpc":1}]}}', "ok", 1),
    ("redmart", "products", '{"code":"E1","message":"denied"}', "api_error", 0),
    ("redmart", "products", None, "transport_error", 0),
]


def test_envelope_statuses(spark):
    rows = [page(i, p, r, b, transport_error="ReadTimeout" if b is None else None)
            for i, (p, r, b, _, _) in enumerate(ENVELOPES)]
    got = {r.page_id: r for r in pages.with_page_status(pages_df(spark, rows)).collect()}
    for i, (_, _, body, status, n) in enumerate(ENVELOPES):
        assert (got[i].status, got[i].n_elements) == (status, n), body
    assert got[3].error_code == "error_auth" and got[3].error_message == "Unknown error"
    assert got[11].error_code == "0" and got[12].error_code is None
    assert got[15].error_message == "denied"
    assert got[16].error_message == "ReadTimeout"


def _fixture_cases():
    """Normalizer cases: made-up products paired with the unified record each must give."""
    here = os.path.dirname(os.path.abspath(__file__))
    path = os.path.join(here, "data", "normalizer_cases.jsonl")
    with open(path, encoding="utf-8") as fh:
        return [json.loads(line) for line in fh if line.strip()]


WRAP = {"shopee": lambda p: {"response": {"item_list": [p]}}, "lazada": lambda p: {"data": {"products": [p]}},
        "redmart": lambda p: {"result": {"data": [p]}}}
RESOURCE = {"shopee": "item_detail", "lazada": "products", "redmart": "products"}


def test_normalizer_cases(spark):
    cases = _fixture_cases()
    rows = [page(100 + i, c["platform"], RESOURCE[c["platform"]], WRAP[c["platform"]](c["in"]))
            for i, c in enumerate(cases)]
    got = {r.page_id: r for r in products.normalized_rows(pages_df(spark, rows)).collect()}
    for i, c in enumerate(cases):
        r = got[100 + i]
        assert [r.platform_id, r.product_name, r.barcode, r.image_url, r.stock] == c["want"], c


def test_lone_objects_and_big_ids(spark):
    rows = [page(1, "lazada", "products", '{"data":{"products":{"item_id":9007199254740993,"skus":[]}}}'),
            page(2, "redmart", "products", '{"result":{"data":{"rpc":"R1","barcodes":[]}}}')]
    got = sorted(products.normalized_rows(pages_df(spark, rows)).collect(), key=lambda r: r.page_id)
    assert got[0].platform_id == "9007199254740993" and got[0].item_id == 9007199254740993
    assert got[1].platform_id == "R1" and got[1].rpc == "R1" and got[1].barcode is None


def test_copies_of_a_page_count_once(spark):
    body = {"response": {"item_list": [{"item_id": 1}, {"item_id": 1}]}}
    rows = [page(7, "shopee", "item_detail", body), page(7, "shopee", "item_detail", body)]
    assert products.normalize_shopee(pages_df(spark, rows)).count() == 2


@pytest.mark.parametrize("total,offsets,numbered", [
    (0, [0], [1]), (50, [0], [1]), (100, [0], [1]), (101, [0, 100], [1, 2]), ("15", [0], [1])])
def test_planned_requests(spark, total, offsets, numbered):
    rows = [page(1, "lazada", "products", {"code": "0", "data": {"total_products": total, "products": []}},
                 load_id="LZ"),
            page(2, "redmart", "products", {"code": "0", "result": {"total": total, "data": []}}, load_id="RM",
                 params={"storeId": "77"})]
    df = pages_df(spark, rows)
    assert sorted(r.offset for r in paging.plan_offset_pages(df).collect()) == offsets
    got = paging.plan_numbered_pages(df).collect()
    assert sorted(r.page for r in got) == numbered and {r.store_param for r in got} == {"77"}


@pytest.mark.parametrize("n_ids,sizes", [(0, []), (50, [50]), (100, [50, 50]), (101, [50, 50, 1])])
def test_detail_batches(spark, n_ids, sizes):
    rows, ids = [], list(range(n_ids))
    chunks = [ids[i:i + 40] for i in range(0, n_ids, 40)] or [[]]
    for k, chunk in enumerate(chunks):
        last = k == len(chunks) - 1
        body = {"error": "", "response": {"item": [{"item_id": i, "item_status": "NORMAL"} for i in chunk],
                                          "has_next_page": not last}}
        rows.append(page(10 + k, "shopee", "item_list", body, page_no=k + 1, params={"offset": str(40 * k)}))
    got = sorted(scans.batch_item_ids(pages_df(spark, rows)).collect(), key=lambda r: r.batch_no)
    assert [r.n_ids for r in got] == sizes
    joined = ",".join(r.item_id_list for r in got)
    assert joined == ",".join(str(i) for i in ids)


def test_chain_stops_at_first_failure(spark):
    ok = {"error": "", "response": {"item": [{"item_id": 1}], "has_next_page": True, "next_offset": 50}}
    rows = [page(1, "shopee", "item_list", ok, page_no=1, params={"offset": "0"}),
            page(2, "shopee", "item_list", {"error": "busy"}, page_no=2, params={"offset": "50"}),
            page(3, "shopee", "item_list", ok, page_no=3, params={"offset": "100"})]
    got = {r.page_no: r.is_stop for r in paging.truncate_page_chain(pages_df(spark, rows)).collect()}
    assert got == {1: False, 2: True}
    cur = {r.page_id: r.next_offset for r in paging.next_cursor_pages(pages_df(spark, rows)).collect()}
    assert cur == {1: 50, 2: None, 3: 50}


def test_upsert_case(spark):
    target = spark.createDataFrame(
        [("1", "shopee", 5), ("2", "shopee", 6), ("1", "lazada", 7)], "platform_id string, store_id string, stock bigint")
    cat = target.select(*[F.col(f.name) if f.name in target.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in PRODUCT_CATALOG.fields])
    batch = [("1", 8, 0), ("3", 9, 1), ("1", None, 2), (None, 4, 3)]
    cand = spark.createDataFrame(
        [(p, "shopee", s, "B", T0, 1, pos, 99, T0) for p, s, pos in batch],
        "platform_id string, store_id string, stock bigint, load_id string, fetched_at timestamp, page_no bigint, "
        "pos int, page_id bigint, landed_at timestamp")
    for c, kind in [("product_name", "string"), ("barcode", "string"), ("image_url", "string"), ("item_id", "bigint"),
                    ("rpc", "string")]:
        cand = cand.withColumn(c, F.lit(None).cast(kind))
    accepted, rejected = merge.reject_null_ids(cand)
    out = merge.merge_latest(cat, merge.as_candidates(accepted))
    assert sorted((r.platform_id, r.store_id, r.stock) for r in out.collect()) == sorted(
        [("1", "shopee", None), ("2", "shopee", 6), ("3", "shopee", 9), ("1", "lazada", 7)])
    assert [(r.platform_id, r.stock) for r in rejected.collect()] == [(None, 4)]


@pytest.mark.parametrize("rows,not_empty,required", [
    ([], (False, "ERROR", "No Shopee products found in database"), (True, True, "No products to check")),
    ([("1", "a"), ("2", ""), ("3", "c")], (True, None, "Found 3 Shopee products"),
     (True, False, "All required fields are populated")),
    ([(None, "a"), ("2", None), ("3", None)], (True, None, "Found 3 Shopee products"),
     (False, False, "1 products missing platform_id; 2 products missing product_name")),
])
def test_check_cases(spark, rows, not_empty, required):
    df = spark.createDataFrame([(p, n, "shopee") for p, n in rows],
                               "platform_id string, product_name string, store_id string")
    got = {(r.store_id, r.check_name): r for r in checks.run_checks(df).collect()}
    assert len(got) == 6
    a = got[("shopee", "products_not_empty")]
    assert (a.passed, a.severity, a.description) == not_empty
    b = got[("shopee", "products_have_required_fields")]
    assert (b.passed, b.skipped, b.description) == required
    assert b.severity == (None if required[0] else "WARN")


SIGNATURE_VECTORS = [
    ("/products/getapp_key1001limit100offset0sign_methodsha256timestamp1700000000000",
     "12adbee1b5b6a43839e899751431c5bb65bdfeecfab612eb7c7099517b815f89"),
    ("1001/api/v2/product/get_item_list1700000000tok2002",
     "c7b3e6786f697f2f4c252595120ea6c947732417152acd27a2a87984afe278b2"),
    ("1001/api/v2/auth/access_token/get1700000000",
     "ab1528e28b08a03dd9d3ddd7e784be85e0d565d60afafb0506f8278337be868f"),
]


def test_signature_vectors(spark):
    # "fixture-secret" is a made-up key used only by these tests.
    df = spark.createDataFrame([("fixture-secret", m) for m, _ in SIGNATURE_VECTORS], "k string, m string")
    got = [r.s for r in df.select(hmac_sha256_hex(F.col("k"), F.col("m")).alias("s")).collect()]
    assert got == [s for _, s in SIGNATURE_VECTORS]


def test_hmac_matches_stdlib_for_any_key_length(spark):
    keys = ["", "k", "x" * 64, "y" * 65, "ключ-секрет" * 9]
    msgs = ["", "hello", "ünïcode ✓", "a" * 300]
    pairs = [(k, m) for k in keys for m in msgs]
    df = spark.createDataFrame(pairs, "k string, m string")
    got = [r.s for r in df.select(hmac_sha256_hex(F.col("k"), F.col("m")).alias("s")).collect()]
    want = [hmac.new(k.encode(), m.encode(), hashlib.sha256).hexdigest() for k, m in pairs]
    assert got == want


def test_missing_id_placeholder_option(spark):
    rows = [page(1, "shopee", "item_detail", {"response": {"item_list": [{"item_name": "No id"}, {"item_id": 3}]}})]
    df = pages_df(spark, rows)
    assert {r.platform_id for r in products.normalized_rows(df).collect()} == {None, "3"}
    assert {r.platform_id for r in products.normalized_rows(df, missing_id="None").collect()} == {"None", "3"}
