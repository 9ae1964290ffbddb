"""Jobs without a SQL statement, checked against plain-Python versions over the same tables."""

import hashlib
import hmac
import json
import unicodedata
import urllib.parse
from collections import Counter, defaultdict

import duckdb
import pandas as pd
import pytest

from shelfsync.plans import jobs
from shelfsync.functions.text import name_key_text
from shelfsync.operators.reference_sql import DEDUPE_BY_KEY
from tests.compare import duckdb_frame


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    """The scale folder and the odd copy with nulls, repeated rows and repeated keys."""
    import os

    from tests.conftest import data_dir
    path = os.path.join(data_dir(), request.param)
    if not os.path.isdir(path):
        pytest.skip("folder not present")
    return path


def _table(root, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{root}/{name}.parquet')").fetchdf()


def _key(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_name_key_laws():
    assert name_key_text("  Ｔｅａ   BAG ") == "tea bag"
    assert name_key_text("Straße") == "strasse"
    assert name_key_text("Cà phê") != name_key_text("Ca phe")
    assert name_key_text("milk 🥛") != name_key_text("milk")


def test_name_duplicates(spark, tables):
    sf001 = tables
    cat = _table(sf001, "product_catalog")
    groups = defaultdict(list)
    for r in cat.itertuples():
        if isinstance(r.product_name, str) and _key(r.product_name):
            groups[(r.store_id, _key(r.product_name))].append(r.platform_id)
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r.store_id, r.name_key): list(r.platform_ids) for r in jobs.name_duplicates(spark, sf001).collect()}
    assert got == want


def _grams(s):
    return {s[i:i + 3] for i in range(len(s) - 2)}


def test_near_duplicate_names_exact(spark, tables):
    sf001 = tables
    cat = _table(sf001, "product_catalog")
    rows = [(r.store_id, r.platform_id, _key(r.product_name)) for r in cat.itertuples()
            if isinstance(r.product_name, str) and _key(r.product_name)]
    want = set()
    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            a, b = rows[i], rows[j]
            if a[2] == b[2]:
                continue
            ga, gb = _grams(a[2]), _grams(b[2])
            if not ga or not gb:
                continue
            sim = len(ga & gb) / len(ga | gb)
            if sim >= 0.8:
                x, y = sorted([(a[0], a[1]), (b[0], b[1])])
                want.add((x[0], x[1], y[0], y[1], round(sim, 9)))
    got = {(r.store_id_a, r.platform_id_a, r.store_id_b, r.platform_id_b, round(r.similarity, 9))
           for r in jobs.near_duplicate_names(spark, sf001).collect()}
    assert got == want


def test_product_match_clusters(spark, tables):
    sf001 = tables
    cat = _table(sf001, "product_catalog").drop_duplicates(["platform_id", "store_id"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in cat.itertuples():
        node = f"{r.store_id}:{r.platform_id}"
        find(node)
        if isinstance(r.barcode, str) and r.barcode.strip():
            parent[find(node)] = find("b:" + r.barcode.strip())
        if isinstance(r.product_name, str) and _key(r.product_name):
            parent[find(node)] = find("n:" + _key(r.product_name))
    members = defaultdict(list)
    for r in cat.itertuples():
        node = f"{r.store_id}:{r.platform_id}"
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        if len(nodes) >= 2:
            for n in nodes:
                want[n] = (min(nodes), len(nodes))
    got = {f"{r.store_id}:{r.platform_id}": (r.cluster_id, r.cluster_size)
           for r in jobs.product_match_clusters(spark, sf001).collect()}
    assert got == want


def _query_map(url):
    if "?" not in url:
        return {}
    out = {}
    for part in url.split("#")[0].split("?", 1)[1].split("&"):
        if not part:
            continue
        k, _, v = part.partition("=")
        out[urllib.parse.unquote_plus(k)] = urllib.parse.unquote_plus(v)
    return out


def _signed(req, auth):
    params = _query_map(req.url)
    params.update(dict(req.params or {}))
    params = {k: v for k, v in params.items() if v not in ("", None)}
    params.update({k: v for k, v in auth.items() if v is not None})
    return params


def test_sign_lazada_requests(spark, tables):
    sf001 = tables
    acc = _table(sf001, "seller_accounts").set_index("account")
    reqs = _table(sf001, "pending_requests")
    want = {}
    for r in reqs.itertuples():
        if r.platform not in ("lazada", "redmart"):
            continue
        a = acc.loc[r.account]
        path = r.url.split("/rest", 1)[1].split("?", 1)[0] if "/rest" in r.url else "/"
        ts = int(r.sign_at.timestamp() * 1000)
        token = r.access_token if isinstance(r.access_token, str) else None
        params = _signed(r, {"app_key": a.app_key, "sign_method": "sha256", "timestamp": str(ts),
                             "access_token": token})
        msg = path + "".join(k + params[k] for k in sorted(params))
        sign = hmac.new(a.app_secret.encode(), msg.encode(), hashlib.sha256).hexdigest().upper()
        want[r.request_id] = (path, ts, sign, tuple(sorted({**params, "sign": sign}.items())))
    got = {r.request_id: (r.path, r.timestamp, r.sign, tuple(sorted(r.signed_params.items())))
           for r in jobs.sign_lazada_requests(spark, sf001).collect()}
    assert got == want


def test_sign_shopee_requests(spark, tables):
    sf001 = tables
    acc = _table(sf001, "seller_accounts").set_index("account")
    reqs = _table(sf001, "pending_requests")
    want = {}
    for r in reqs.itertuples():
        if r.platform != "shopee":
            continue
        a = acc.loc[r.account]
        path = urllib.parse.urlsplit(r.url).path
        ts = int(r.sign_at.timestamp())
        partner = path.startswith("/api/v2/public/") or path.startswith("/api/v2/auth/")
        token = r.access_token if isinstance(r.access_token, str) else None
        if pd.isna(a.partner_id) or (not partner and pd.isna(a.shop_id)):
            want[r.request_id] = (path, ts, None, None)
            continue
        pid, sid = str(int(a.partner_id)), None if pd.isna(a.shop_id) else str(int(a.shop_id))
        if partner:
            msg = f"{pid}{path}{ts}"
        elif token is None:
            want[r.request_id] = (path, ts, None, None)
            continue
        else:
            msg = f"{pid}{path}{ts}{token}{sid}"
        sign = hmac.new(a.app_secret.encode(), msg.encode(), hashlib.sha256).hexdigest()
        auth = {"partner_id": pid, "timestamp": str(ts), "sign": sign}
        if not partner:
            auth.update({"shop_id": sid, "access_token": token})
        want[r.request_id] = (path, ts, sign, tuple(sorted(_signed(r, auth).items())))
    got = {r.request_id: (r.path, r.timestamp, r.sign,
                          None if r.signed_params is None else tuple(sorted(r.signed_params.items())))
           for r in jobs.sign_shopee_requests(spark, sf001).collect()}
    assert got == want


def test_follow_cursor_chain(spark, tables):
    sf001 = tables
    nxt = {r.page_id: r for r in jobs.next_cursor_pages(spark, sf001).collect()}
    pages = _table(sf001, "api_pages").drop_duplicates("page_id")
    by_load = defaultdict(dict)
    for p in pages.itertuples():
        if p.platform == "shopee" and p.resource == "item_list" and nxt[p.page_id].offset is not None:
            cur = by_load[p.load_id].get(nxt[p.page_id].offset)
            if cur is None or (p.fetched_at, p.page_id) > (cur.fetched_at, cur.page_id):
                by_load[p.load_id][nxt[p.page_id].offset] = p
    want = set()
    for load, offsets in by_load.items():
        off, hop, seen = 0, 0, set()
        while off in offsets and off not in seen:
            seen.add(off)
            p = offsets[off]
            n = nxt[p.page_id].next_offset
            ended = n is None or n not in offsets or n in seen
            want.add((load, hop, p.page_id, off, n, ended))
            if ended:
                break
            off, hop = n, hop + 1
    got = {(r.load_id, r.hop, r.page_id, r.offset, r.next_offset, r.ended)
           for r in jobs.follow_cursor_chain(spark, sf001).collect()}
    assert got == want


def _clean(v):
    return None if pd.isna(v) else v


def test_catalog_diff_between_loads(spark, tables):
    sf001 = tables
    per_load = duckdb_frame(sf001, DEDUPE_BY_KEY)
    runs = _table(sf001, "sync_runs")
    ok = runs[(runs.status == "SUCCESS") & (runs.job_name != "order_scan")].sort_values(["started_at", "load_id"])
    products = defaultdict(dict)
    for r in per_load.itertuples():
        stock = None if pd.isna(r.stock) else int(r.stock)
        products[r.load_id][(r.platform_id, r.store_id)] = (_clean(r.product_name), _clean(r.barcode),
                                                           _clean(r.image_url), stock)
    want = set()
    for account, g in ok.groupby("account"):
        loads = list(g.load_id)
        for prev, cur in zip(loads, loads[1:]):
            a, b = products.get(prev, {}), products.get(cur, {})
            for k in set(a) | set(b):
                if k not in a:
                    want.add((account, cur, prev, k[0], k[1], "added"))
                elif k not in b:
                    want.add((account, cur, prev, k[0], k[1], "removed"))
                elif a[k] != b[k]:
                    want.add((account, cur, prev, k[0], k[1], "changed"))
    got = {(r.account, r.load_id, r.prev_load_id, r.platform_id, r.store_id, r.change)
           for r in jobs.catalog_diff_between_loads(spark, sf001).collect()}
    assert got == want


def test_approximate_reports_within_bounds(spark, sf001):
    from shelfsync.operators.reference_sql import APPROX_DISTINCT_PRODUCTS_EXACT
    exact = {(r.store_id, r.account): (r.distinct_products, r.observations)
             for r in duckdb_frame(sf001, APPROX_DISTINCT_PRODUCTS_EXACT).itertuples()}
    exact = {(s, None if a != a or a is None else a): v for (s, a), v in exact.items()}
    got = {(r.store_id, r.account): (r.distinct_products, r.observations)
           for r in jobs.approx_distinct_products(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (d, n) in got.items():
        assert n == exact[k][1] and abs(d - exact[k][0]) <= 0.05 * exact[k][0], k
    cat = _table(sf001, "product_catalog")
    for r in jobs.approx_stock_quantiles(spark, sf001).collect():
        vals = sorted(int(x) for x in cat[cat.store_id == r.store_id].stock.dropna())
        assert r.n == len(vals) and r.max_stock == vals[-1]
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in vals and abs(sum(x <= v for x in vals) - q * len(vals)) <= 0.01 * len(vals) + 1


def test_sample_is_repeatable_and_sized(spark, sf001):
    from shelfsync.operators.catalog import sample_catalog
    from shelfsync.sources.tables import read_table
    cat = read_table(spark, sf001, "product_catalog")
    a = sorted(map(tuple, sample_catalog(cat, 0.3, 7).collect()))
    b = sorted(map(tuple, sample_catalog(cat.repartition(5), 0.3, 7).collect()))
    assert a == b
    n = cat.count()
    assert abs(len(a) - 0.3 * n) <= 4 * (n * 0.3 * 0.7) ** 0.5


def test_schema_conflict_is_an_error(spark):
    from shelfsync.operators.schema_evolution import SchemaConflict, evolve
    good = spark.createDataFrame([("1", 2)], "platform_id string, stock bigint")
    bad = spark.createDataFrame([("1", "2")], "platform_id string, stock string")
    rows, types = evolve([good, spark.createDataFrame([("x",)], "rpc string")], {"platform_id": "string",
                                                                                "stock": "bigint"})
    assert types == {"platform_id": "string", "stock": "bigint", "rpc": "string"} and rows.count() == 2
    with pytest.raises(SchemaConflict):
        evolve([good, bad], {"platform_id": "string", "stock": "bigint"})


def test_resume_stopped_scans(spark, tables):
    sf001 = tables
    chain = {}
    for r in jobs.truncate_page_chain(spark, sf001).collect():
        chain.setdefault((r.load_id, r.resource), {})[r.page_no] = r
    nxt = {r.page_id: r.next_offset for r in jobs.next_cursor_pages(spark, sf001).collect()}
    first_total = {}
    for r in jobs.plan_offset_pages(spark, sf001).collect():
        first_total[r.load_id] = r.total
    for r in jobs.plan_numbered_pages(spark, sf001).collect():
        first_total[r.load_id] = r.total
    runs = _table(sf001, "sync_runs")
    want = set()
    for r in runs[(runs.status == "STARTED") & (runs.job_name != "order_scan")].itertuples():
        res = "item_list" if r.platform == "shopee" else "products"
        c = chain.get((r.load_id, res), {})
        done = 0
        while done + 1 in c and c[done + 1].status == "ok":
            done += 1
        if r.platform == "shopee":
            n = nxt[c[done].page_id] if done else 0
            if done and n is None:
                continue
            want.add((r.load_id, r.account, r.platform, res, done, n, None))
        else:
            total = first_total.get(r.load_id) if 1 in c and c[1].status == "ok" else None
            if total is not None and done * 100 >= total:
                continue
            want.add((r.load_id, r.account, r.platform, res, done, done * 100 if r.platform == "lazada" else None,
                      done + 1 if r.platform == "redmart" else None))
    got = {(r.load_id, r.account, r.platform, r.resource, r.done_pages, r.resume_offset, r.resume_page)
           for r in jobs.resume_stopped_scans(spark, sf001).collect()}
    assert got == want


def _observations(sf001):
    from shelfsync.operators.reference_sql import NORMALIZED_CTE
    return duckdb_frame(sf001, f"WITH {NORMALIZED_CTE} SELECT DISTINCT * FROM obs")


def test_catalog_growth(spark, tables):
    sf001 = tables
    obs = _observations(sf001)
    spans = obs.groupby(["platform_id", "store_id"]).fetched_at.agg(first="min", last="max").reset_index()
    want = Counter()
    for r in spans.itertuples():
        want[(r.store_id, r.first.tz_convert("UTC").date(), "new")] += 1
        want[(r.store_id, r.last.tz_convert("UTC").date(), "last")] += 1
    got = Counter()
    for r in jobs.catalog_growth(spark, sf001).collect():
        got[(r.store_id, r.day, "new")] += r.new_products
        got[(r.store_id, r.day, "last")] += r.last_seen_products
    assert +got == +want


def test_stock_outage_periods(spark, tables):
    sf001 = tables
    obs = _observations(sf001).sort_values(["fetched_at", "page_no", "pos", "page_id"])
    want = set()
    for (pid, sid), g in obs.groupby(["platform_id", "store_id"], sort=False):
        period, start, zeros = 0, None, 0
        for r in g.itertuples():
            if pd.isna(r.stock):
                continue
            if r.stock == 0:
                if start is None:
                    period, start, zeros = period + 1, r.fetched_at, 0
                zeros += 1
            elif start is not None:
                want.add((pid, sid, period, start.tz_convert("UTC").replace(tzinfo=None),
                          r.fetched_at.tz_convert("UTC").replace(tzinfo=None), zeros))
                start = None
        if start is not None:
            want.add((pid, sid, period, start.tz_convert("UTC").replace(tzinfo=None), None, zeros))
    got = {(r.platform_id, r.store_id, r.period_no, r.started_at, r.ended_at, r.zero_sightings)
           for r in jobs.stock_outage_periods(spark, sf001).collect()}
    assert got == want
