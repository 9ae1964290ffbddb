"""Reference SQL (DuckDB dialect) stating what several jobs return.

These are independent statements of the same rules over the landed tables,
registered as views named ``api_pages``, ``product_catalog``, ``sync_runs``,
``seller_accounts`` and ``pending_requests``. They parse JSON with DuckDB's JSON
functions instead of Spark's VARIANT, so a disagreement points at a real rule
mismatch. Tests compare each job's rows with its query here.
"""

from __future__ import annotations

# Integer text: digits with an optional minus sign.
INT_RE = "'^-?[0-9]+$'"


def _int(text_sql: str) -> str:
    return f"(CASE WHEN regexp_matches({text_sql}, {INT_RE}) THEN try_cast({text_sql} AS BIGINT) END)"


def _jtext(j: str, path: str) -> str:
    return f"json_extract_string({j}, '{path}')"


def _jtype(j: str, path: str) -> str:
    return f"json_type(json_extract({j}, '{path}'))"


_SHOPEE_ERROR = (
    "CASE WHEN json_extract(j, '$.error') IS NULL OR {t} = 'NULL' THEN false "
    "WHEN {t} = 'VARCHAR' THEN json_extract_string(j, '$.error') <> '' "
    "WHEN {t} = 'BOOLEAN' THEN json_extract_string(j, '$.error') = 'true' "
    "WHEN {t} = 'ARRAY' THEN json_array_length(json_extract(j, '$.error')) > 0 "
    "WHEN {t} = 'OBJECT' THEN len(json_keys(json_extract(j, '$.error'))) > 0 "
    "ELSE coalesce(try_cast(json_extract_string(j, '$.error') AS DOUBLE) <> 0, true) END"
).format(t=_jtype("j", "$.error"))

_CODE_ERROR = (
    "(json_extract(j, '$.code') IS NOT NULL AND NOT coalesce("
    f"{_jtype('j', '$.code')} = 'VARCHAR' AND json_extract_string(j, '$.code') = '0', false))")

_MESSAGE = ("CASE WHEN json_extract(j, '$.message') IS NULL THEN 'Unknown error' "
            f"WHEN {_jtype('j', '$.message')} = 'NULL' THEN NULL ELSE json_extract_string(j, '$.message') END")

_PAYLOAD_PATH = ("CASE WHEN platform = 'shopee' AND resource = 'item_list' THEN '$.response.item' "
                 "WHEN platform = 'shopee' AND resource = 'item_detail' THEN '$.response.item_list' "
                 "WHEN platform = 'shopee' AND resource = 'orders' THEN '$.response.order_list' "
                 "WHEN platform = 'lazada' THEN '$.data.products' WHEN platform = 'redmart' THEN '$.result.data' END")

# One row per distinct page with status, error details and element count.
PAGE_STATUS_CTE = f"""
distinct_pages AS (SELECT DISTINCT ON (page_id) * FROM api_pages ORDER BY page_id),
parsed AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                 THEN body::JSON END AS j
  FROM distinct_pages),
typed AS (
  SELECT *, json_extract(j, {_PAYLOAD_PATH}) AS payload FROM parsed),
page_status AS (
  SELECT *,
    CASE WHEN body IS NULL THEN 'transport_error'
         WHEN j IS NULL THEN 'malformed'
         WHEN platform = 'shopee' THEN (CASE WHEN {_SHOPEE_ERROR} THEN 'api_error'
                                             WHEN {_jtype('j', '$.response')} = 'OBJECT' THEN 'ok'
                                             ELSE 'unexpected' END)
         WHEN {_CODE_ERROR} THEN 'api_error'
         WHEN payload IS NOT NULL AND json_type(payload) <> 'NULL' THEN 'ok'
         ELSE 'unexpected' END AS status
  FROM typed),
classified AS (
  SELECT *,
    CASE WHEN status <> 'api_error' THEN NULL
         WHEN platform = 'shopee' THEN json_extract_string(j, '$.error')
         WHEN {_jtype('j', '$.code')} = 'NULL' THEN NULL
         ELSE json_extract_string(j, '$.code') END AS error_code,
    CASE WHEN status = 'api_error' THEN {_MESSAGE}
         WHEN status = 'transport_error' THEN transport_error END AS error_message,
    CAST(CASE WHEN status <> 'ok' THEN 0
         WHEN json_type(payload) = 'ARRAY' THEN json_array_length(payload)
         WHEN platform = 'shopee' THEN 0
         ELSE 1 END AS INTEGER) AS n_elements
  FROM page_status)
"""

CLASSIFY_SHOPEE_PAGES = f"""
WITH {PAGE_STATUS_CTE}
SELECT page_id, load_id, account, resource, page_no, status, error_code, error_message, n_elements
FROM classified WHERE platform = 'shopee'
"""

CLASSIFY_CODED_PAGES = f"""
WITH {PAGE_STATUS_CTE}
SELECT page_id, load_id, platform, account, page_no, status, error_code, error_message, n_elements
FROM classified WHERE platform IN ('lazada', 'redmart')
"""

QUARANTINE_BAD_PAGES = f"""
WITH {PAGE_STATUS_CTE}
SELECT page_id, load_id, platform, account, resource, page_no, fetched_at, status, error_code, error_message, body
FROM classified WHERE status <> 'ok'
"""

PAGE_ERROR_SUMMARY = f"""
WITH {PAGE_STATUS_CTE}
SELECT platform, account, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS pages,
  count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'api_error') AS api_error,
  count(*) FILTER (WHERE status = 'malformed') AS malformed,
  count(*) FILTER (WHERE status = 'unexpected') AS unexpected,
  count(*) FILTER (WHERE status = 'transport_error') AS transport_error,
  (count(*) - count(*) FILTER (WHERE status = 'ok')) / count(*) AS failure_rate
FROM classified GROUP BY ALL
"""

API_ERROR_MESSAGES = f"""
WITH {PAGE_STATUS_CTE}
SELECT platform, status, error_code, error_message, count(*) AS pages, count(DISTINCT account) AS accounts,
  min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM classified WHERE status IN ('api_error', 'transport_error') GROUP BY ALL
"""

PAGE_TOTALS = f"""
WITH {PAGE_STATUS_CTE}
SELECT load_id, max(platform) AS platform, max(account) AS account, resource, count(*) AS pages,
  count(*) FILTER (WHERE status = 'ok') AS ok_pages,
  CAST(coalesce(sum(n_elements) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS items_fetched,
  max(CASE WHEN status = 'ok' THEN
      CASE WHEN resource = 'item_list' THEN {_int(_jtext('j', '$.response.total_count'))}
           WHEN platform = 'lazada' THEN {_int(_jtext('j', '$.data.total_products'))}
           WHEN platform = 'redmart' THEN {_int(_jtext('j', '$.result.total'))} END END) AS server_total
FROM classified WHERE resource IN ('item_list', 'item_detail', 'products')
GROUP BY load_id, resource
"""

NEXT_CURSOR_PAGES = f"""
WITH {PAGE_STATUS_CTE}
SELECT page_id, load_id, account, page_no, {_int("params['offset']")} AS "offset",
  CASE WHEN status = 'ok' AND {_jtype('j', '$.response.has_next_page')} = 'BOOLEAN'
            AND json_extract_string(j, '$.response.has_next_page') = 'true'
       THEN coalesce({_int(_jtext('j', '$.response.next_offset'))}, {_int("params['offset']")} + 50) END
       AS next_offset
FROM classified WHERE platform = 'shopee' AND resource = 'item_list'
"""

TRUNCATE_PAGE_CHAIN = f"""
WITH all_pages AS (SELECT * FROM api_pages),
represented AS (
  SELECT * FROM all_pages
  QUALIFY row_number() OVER (PARTITION BY load_id, resource, page_no ORDER BY fetched_at DESC, page_id DESC) = 1),
{PAGE_STATUS_CTE.replace("SELECT DISTINCT ON (page_id) * FROM api_pages ORDER BY page_id", "SELECT * FROM represented")},
flagged AS (
  SELECT *, (status <> 'ok'
     OR (platform = 'shopee' AND resource = 'item_list' AND NOT coalesce(
         {_jtype('j', '$.response.has_next_page')} = 'BOOLEAN' AND json_extract_string(j, '$.response.has_next_page') = 'true', false))
     OR (platform = 'shopee' AND resource = 'orders' AND NOT coalesce(
         {_jtype('j', '$.response.more')} = 'BOOLEAN' AND json_extract_string(j, '$.response.more') = 'true', false)))
     AS terminal
  FROM classified),
stops AS (SELECT load_id, resource, min(page_no) AS stop_page FROM flagged WHERE terminal GROUP BY ALL)
SELECT f.page_id, f.load_id, f.platform, f.account, f.resource, f.page_no, f.status,
  coalesce(f.page_no = s.stop_page, false) AS is_stop
FROM flagged f LEFT JOIN stops s USING (load_id, resource)
WHERE s.stop_page IS NULL OR f.page_no <= s.stop_page
"""

_FIRST_PAGE = f"""
first_pages AS (
  SELECT * FROM api_pages WHERE platform = '{{platform}}' AND resource = 'products' AND page_no = 1
  QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY fetched_at DESC, page_id DESC) = 1),
{PAGE_STATUS_CTE.replace("SELECT DISTINCT ON (page_id) * FROM api_pages ORDER BY page_id", "SELECT * FROM first_pages")}
"""

PLAN_OFFSET_PAGES = f"""
WITH {_FIRST_PAGE.format(platform='lazada')},
totals AS (SELECT load_id, account, coalesce({_int(_jtext('j', '$.data.total_products'))}, 0) AS total
           FROM classified WHERE status = 'ok')
SELECT load_id, account, o AS "offset", CAST(100 AS BIGINT) AS "limit", total
FROM totals, unnest(range(0, greatest(total, 1), 100)) AS r(o)
"""

PLAN_NUMBERED_PAGES = f"""
WITH {_FIRST_PAGE.format(platform='redmart')},
totals AS (SELECT load_id, account, params['storeId'] AS store_param,
                  coalesce({_int(_jtext('j', '$.result.total'))}, 0) AS total
           FROM classified WHERE status = 'ok')
SELECT load_id, account, store_param, p AS page, CAST(100 AS BIGINT) AS page_size, total
FROM totals, unnest(range(1, greatest(CAST(ceil(total / 100) AS BIGINT), 1) + 1)) AS r(p)
"""

PAGE_GAPS = """
WITH chains AS (SELECT load_id, resource, max(account) AS account, max(page_no) AS m FROM api_pages GROUP BY ALL),
wanted AS (SELECT load_id, resource, account, n FROM chains, unnest(range(1, m)) AS r(n))
SELECT w.load_id, w.account, w.resource, w.n AS missing_page_no
FROM wanted w ANTI JOIN api_pages p ON p.load_id = w.load_id AND p.resource = w.resource AND p.page_no = w.n
"""

DUPLICATE_PAGE_LANDINGS = """
SELECT load_id, max(account) AS account, resource, page_no, count(*) AS landings,
  count(DISTINCT page_id) AS page_ids,
  count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS bodies,
  min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM api_pages GROUP BY load_id, resource, page_no HAVING count(*) > 1
"""

LATE_PAGES = """
WITH d AS (SELECT DISTINCT ON (page_id) * FROM api_pages ORDER BY page_id),
ends AS (SELECT load_id, max(finished_at) AS finished_at FROM sync_runs GROUP BY load_id)
SELECT page_id, d.load_id, account, resource, page_no, fetched_at, landed_at,
  CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay_seconds,
  coalesce(e.finished_at < landed_at, false) AS after_run_end
FROM d LEFT JOIN ends e USING (load_id)
WHERE epoch_us(landed_at) - epoch_us(fetched_at) >= CAST(3600 AS BIGINT) * 1000000
"""

REQUEST_RATE_PER_ACCOUNT = """
WITH d AS (SELECT DISTINCT ON (page_id) * FROM api_pages ORDER BY page_id),
h AS (SELECT account, max(platform) AS platform, date_trunc('hour', timezone('UTC', fetched_at)) AS hour,
             count(*) AS n FROM d GROUP BY account, hour)
SELECT account, max(platform) AS platform, CAST(sum(n) AS BIGINT) AS calls, count(*) AS active_hours,
  arg_min(hour, (-n, hour)) AS busiest_hour, arg_min(n, (-n, hour)) AS busiest_calls,
  sum(n) / count(*) AS avg_per_active_hour
FROM h GROUP BY account
"""

SYNC_RUN_DURATIONS = """
SELECT job_name, "trigger", count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
  count(*) FILTER (WHERE status = 'FAILURE') AS failed, count(*) FILTER (WHERE status = 'STARTED') AS stopped,
  avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS avg_seconds,
  CAST(floor(max((epoch_us(finished_at) - epoch_us(started_at)) / 1e6)) AS BIGINT) AS max_seconds,
  avg((epoch_us(started_at) - epoch_us(scheduled_at)) / 1e6) AS start_delay_avg
FROM sync_runs GROUP BY ALL
"""

LOAD_FRESHNESS = """
WITH as_of_t AS (SELECT max(started_at) AS t FROM sync_runs),
ok AS (SELECT account,
              arg_max(load_id, (coalesce(finished_at, TIMESTAMPTZ '1900-01-01 00:00:00+00'), load_id)) AS last_load_id,
              arg_max(finished_at, (coalesce(finished_at, TIMESTAMPTZ '1900-01-01 00:00:00+00'), load_id))
                AS last_success_at
       FROM sync_runs, as_of_t WHERE status = 'SUCCESS' AND job_name <> 'order_scan' AND started_at <= as_of_t.t
       GROUP BY account)
SELECT a.account, a.platform, a.active, ok.last_load_id, ok.last_success_at,
  (epoch_us((SELECT t FROM as_of_t)) - epoch_us(ok.last_success_at)) / 3.6e9 AS hours_since,
  (SELECT count(*) FROM sync_runs r, as_of_t WHERE r.account = a.account AND r.status IN ('FAILURE', 'STARTED')
     AND r.started_at <= as_of_t.t AND (ok.last_success_at IS NULL OR r.started_at > ok.last_success_at))
     AS failed_since
FROM seller_accounts a LEFT JOIN ok USING (account)
"""

CATALOG_COLUMNS_SQL = "platform_id, product_name, barcode, image_url, stock, store_id, item_id, rpc, load_id, loaded_at"

SCAN_CATALOG = f"SELECT {CATALOG_COLUMNS_SQL} FROM product_catalog"

PRODUCT_COUNT = "SELECT 'shopee' AS store_id, count(*) AS product_count FROM product_catalog WHERE store_id = 'shopee'"

NULL_FIELD_COUNT = "SELECT 'shopee' AS store_id, field, null_count FROM (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in CATALOG_COLUMNS_SQL.split(", ")
) + " FROM product_catalog WHERE store_id = 'shopee') UNPIVOT (null_count FOR field IN (" + CATALOG_COLUMNS_SQL + "))"

COUNT_BY_PLATFORM = "SELECT store_id, count(*) AS product_count FROM product_catalog GROUP BY store_id"

PREVIEW_CATALOG = f"SELECT {CATALOG_COLUMNS_SQL} FROM product_catalog ORDER BY store_id, platform_id LIMIT 10"

OUT_OF_STOCK_PRODUCTS = f"SELECT {CATALOG_COLUMNS_SQL} FROM product_catalog WHERE stock = 0"

STOCK_BY_PLATFORM = """
SELECT store_id, count(*) AS products, count(stock) AS with_stock, count(*) FILTER (WHERE stock = 0) AS zero_stock,
  CAST(sum(stock) AS BIGINT) AS total_stock, CASE WHEN count(stock) > 0 THEN sum(stock) / count(stock) END AS avg_stock
FROM product_catalog GROUP BY store_id
"""

TOP_STOCK_PRODUCTS = """
SELECT store_id, CAST(r AS INTEGER) AS rank, platform_id, product_name, stock FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY stock DESC, platform_id) AS r
  FROM product_catalog WHERE stock IS NOT NULL) WHERE r <= 10
"""

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

IMAGE_COVERAGE = f"""
SELECT store_id, count(*) AS products,
  count(*) FILTER (WHERE image_url IS NOT NULL AND {_TRIM.format(c='image_url')} <> '') AS with_image,
  count(*) FILTER (WHERE image_url IS NOT NULL AND {_TRIM.format(c='image_url')} = '') AS empty_image,
  count(*) FILTER (WHERE image_url IS NOT NULL AND {_TRIM.format(c='image_url')} <> '') / count(*) AS coverage
FROM product_catalog GROUP BY store_id
"""

CATALOG_KEY_INTEGRITY = f"""
WITH k AS (SELECT store_id, platform_id, count(*) AS n FROM product_catalog GROUP BY ALL)
SELECT c.store_id, count(*) AS rows,
  count(*) FILTER (WHERE platform_id IS NULL) AS null_platform_id,
  count(*) FILTER (WHERE platform_id = 'None') AS placeholder_none,
  count(*) FILTER (WHERE platform_id IS NOT NULL AND {_TRIM.format(c='platform_id')} = '') AS blank_platform_id,
  (SELECT count(*) FROM k WHERE k.store_id IS NOT DISTINCT FROM c.store_id AND n > 1) AS duplicate_keys,
  count(*) FILTER (WHERE platform_id IS NOT NULL AND ((item_id IS NOT NULL AND CAST(item_id AS VARCHAR) <> platform_id)
                   OR (rpc IS NOT NULL AND rpc <> platform_id))) AS id_mismatch
FROM product_catalog c GROUP BY c.store_id
"""

CROSS_PLATFORM_BARCODES = f"""
WITH b AS (SELECT store_id, {_TRIM.format(c='barcode')} AS barcode FROM product_catalog WHERE barcode IS NOT NULL)
SELECT barcode, count(DISTINCT store_id) AS n_platforms, count(*) AS n_products,
  list_sort(list_distinct(list(store_id))) AS platforms
FROM b WHERE barcode <> '' GROUP BY barcode HAVING count(DISTINCT store_id) >= 2
"""

DUPLICATE_BARCODES = f"""
WITH b AS (SELECT store_id, platform_id, {_TRIM.format(c='barcode')} AS barcode FROM product_catalog
           WHERE barcode IS NOT NULL)
SELECT store_id, barcode, count(*) AS n_products, list_sort(list(platform_id)) AS platform_ids
FROM b WHERE barcode <> '' GROUP BY store_id, barcode HAVING count(*) >= 2
"""

_CHECK_COUNTS = """
expected AS (SELECT * FROM (VALUES ('shopee', 'Shopee', 0), ('lazada', 'Lazada', 1), ('redmart', 'Redmart', 2))
             AS t(store_id, title, ord)),
counts AS (
  SELECT e.store_id, e.title, e.ord, count(c.store_id) AS n,
    count(c.store_id) FILTER (WHERE c.platform_id IS NULL) AS a,
    count(c.store_id) FILTER (WHERE c.product_name IS NULL) AS b
  FROM expected e LEFT JOIN {rows} c ON c.store_id = e.store_id GROUP BY e.store_id, e.title, e.ord)
"""

_NOT_EMPTY_ROWS = """
SELECT store_id, 'products_not_empty' AS check_name, n > 0 AS passed, CASE WHEN n = 0 THEN 'ERROR' END AS severity,
  false AS skipped, n AS product_count, CAST(NULL AS BIGINT) AS null_platform_id,
  CAST(NULL AS BIGINT) AS null_product_name,
  CASE WHEN n = 0 THEN 'No ' || title || ' products found in database'
       ELSE 'Found ' || n || ' ' || title || ' products' END AS description
FROM counts
"""

_REQUIRED_ROWS = """
SELECT store_id, 'products_have_required_fields' AS check_name, n = 0 OR (a = 0 AND b = 0) AS passed,
  CASE WHEN n > 0 AND (a > 0 OR b > 0) THEN 'WARN' END AS severity, n = 0 AS skipped, n AS product_count,
  CASE WHEN n > 0 THEN a END AS null_platform_id, CASE WHEN n > 0 THEN b END AS null_product_name,
  CASE WHEN n = 0 THEN 'No products to check'
       WHEN a > 0 OR b > 0 THEN concat_ws('; ', CASE WHEN a > 0 THEN a || ' products missing platform_id' END,
                                          CASE WHEN b > 0 THEN b || ' products missing product_name' END)
       ELSE 'All required fields are populated' END AS description
FROM counts
"""

CHECK_NOT_EMPTY = ("WITH " + _CHECK_COUNTS.format(rows="product_catalog") +
                   "SELECT store_id, passed, severity, product_count, description FROM (" + _NOT_EMPTY_ROWS + ")")

CHECK_REQUIRED_FIELDS = ("WITH " + _CHECK_COUNTS.format(rows="product_catalog") +
                         "SELECT store_id, passed, severity, skipped, product_count, null_platform_id, "
                         "null_product_name, description FROM (" + _REQUIRED_ROWS + ")")

RUN_CHECKS = ("WITH " + _CHECK_COUNTS.format(rows="product_catalog") + _NOT_EMPTY_ROWS + " UNION ALL " +
              _REQUIRED_ROWS)

QUERIES = {
    "classify_shopee_pages": CLASSIFY_SHOPEE_PAGES,
    "classify_coded_pages": CLASSIFY_CODED_PAGES,
    "quarantine_bad_pages": QUARANTINE_BAD_PAGES,
    "page_error_summary": PAGE_ERROR_SUMMARY,
    "api_error_messages": API_ERROR_MESSAGES,
    "page_totals": PAGE_TOTALS,
    "next_cursor_pages": NEXT_CURSOR_PAGES,
    "truncate_page_chain": TRUNCATE_PAGE_CHAIN,
    "plan_offset_pages": PLAN_OFFSET_PAGES,
    "plan_numbered_pages": PLAN_NUMBERED_PAGES,
    "page_gaps": PAGE_GAPS,
    "duplicate_page_landings": DUPLICATE_PAGE_LANDINGS,
    "late_pages": LATE_PAGES,
    "request_rate_per_account": REQUEST_RATE_PER_ACCOUNT,
    "sync_run_durations": SYNC_RUN_DURATIONS,
    "load_freshness": LOAD_FRESHNESS,
    "scan_catalog": SCAN_CATALOG,
    "product_count": PRODUCT_COUNT,
    "null_field_count": NULL_FIELD_COUNT,
    "count_by_platform": COUNT_BY_PLATFORM,
    "preview_catalog": PREVIEW_CATALOG,
    "out_of_stock_products": OUT_OF_STOCK_PRODUCTS,
    "stock_by_platform": STOCK_BY_PLATFORM,
    "top_stock_products": TOP_STOCK_PRODUCTS,
    "image_coverage": IMAGE_COVERAGE,
    "catalog_key_integrity": CATALOG_KEY_INTEGRITY,
    "cross_platform_barcodes": CROSS_PLATFORM_BARCODES,
    "duplicate_barcodes": DUPLICATE_BARCODES,
    "check_not_empty": CHECK_NOT_EMPTY,
    "check_required_fields": CHECK_REQUIRED_FIELDS,
    "run_checks": RUN_CHECKS,
}


def all_queries() -> dict[str, str]:
    return dict(QUERIES)


def _ptext(path: str) -> str:
    return f"json_extract_string(e, '{path}')"


def _pint(path: str) -> str:
    return _int(_ptext(path))


_ID_TEXT = f"coalesce(CAST({_pint('$.item_id')} AS VARCHAR), {_ptext('$.item_id')})"

# Payload elements of ok product pages: (page columns..., pos, e).
ELEMENTS_CTE = f"""
{PAGE_STATUS_CTE},
product_pages AS (
  SELECT * FROM classified
  WHERE status = 'ok' AND ((platform = 'shopee' AND resource = 'item_detail')
                           OR (platform IN ('lazada', 'redmart') AND resource = 'products'))),
element_lists AS (
  SELECT *, CASE WHEN json_type(payload) = 'ARRAY' THEN CAST(payload AS JSON[])
                 WHEN platform = 'shopee' THEN CAST([] AS JSON[]) ELSE [payload] END AS elems
  FROM product_pages),
elements AS (
  SELECT page_id, load_id, platform, account, fetched_at, page_no, landed_at,
         CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos, unnest(elems) AS e
  FROM element_lists)
"""

NORMALIZED_CTE = f"""
{ELEMENTS_CTE},
normalized AS (
  SELECT {_ID_TEXT} AS platform_id, {_ptext('$.item_name')} AS product_name,
    CASE WHEN {_ptext('$.gtin_code')} IS NULL OR {_ptext('$.gtin_code')} IN ('', '00') THEN {_ptext('$.item_sku')}
         ELSE {_ptext('$.gtin_code')} END AS barcode,
    {_ptext('$.image.image_url_list[0]')} AS image_url,
    CASE WHEN json_type(json_extract(e, '$.stock_info_v2.seller_stock')) = 'ARRAY'
              AND json_array_length(json_extract(e, '$.stock_info_v2.seller_stock')) > 0
         THEN {_pint('$.stock_info_v2.seller_stock[0].stock')}
         ELSE {_pint('$.stock_info_v2.total_available_stock')} END AS stock,
    'shopee' AS store_id, {_pint('$.item_id')} AS item_id, CAST(NULL AS VARCHAR) AS rpc,
    load_id, account, page_id, fetched_at, page_no, pos, landed_at
  FROM elements WHERE platform = 'shopee'
  UNION ALL
  SELECT {_ID_TEXT}, {_ptext('$.attributes.name')}, {_ptext('$.skus[0].SellerSku')},
    list_filter(json_extract_string(e, '$.skus[0].Images[*]'), lambda x: x IS NOT NULL AND x <> '')[1],
    {_pint('$.skus[0].quantity')}, 'lazada', {_pint('$.item_id')}, CAST(NULL AS VARCHAR),
    load_id, account, page_id, fetched_at, page_no, pos, landed_at
  FROM elements WHERE platform = 'lazada'
  UNION ALL
  SELECT {_ptext('$.rpc')}, {_ptext('$.title')}, {_ptext('$.barcodes[0]')}, CAST(NULL AS VARCHAR),
    CAST(NULL AS BIGINT), 'redmart', CAST(NULL AS BIGINT), {_ptext('$.rpc')},
    load_id, account, page_id, fetched_at, page_no, pos, landed_at
  FROM elements WHERE platform = 'redmart'),
obs AS (SELECT * FROM normalized WHERE platform_id IS NOT NULL)
"""

NORMALIZED_COLUMNS_SQL = ("platform_id, product_name, barcode, image_url, stock, store_id, item_id, rpc, "
                          "load_id, account, page_id, fetched_at, page_no, pos")

NORMALIZE_SHOPEE = f"WITH {NORMALIZED_CTE} SELECT {NORMALIZED_COLUMNS_SQL} FROM normalized WHERE store_id = 'shopee'"
NORMALIZE_LAZADA = f"WITH {NORMALIZED_CTE} SELECT {NORMALIZED_COLUMNS_SQL} FROM normalized WHERE store_id = 'lazada'"
NORMALIZE_REDMART = f"WITH {NORMALIZED_CTE} SELECT {NORMALIZED_COLUMNS_SQL} FROM normalized WHERE store_id = 'redmart'"

EVOLVE_SCHEMA = (f"WITH {NORMALIZED_CTE} SELECT platform_id, product_name, barcode, image_url, stock, store_id, "
                 "item_id, rpc, page_id, pos FROM normalized")

_OBS_ORDER_DESC = "fetched_at DESC, page_no DESC, pos DESC, page_id DESC"

DEDUPE_BY_KEY = f"""
WITH {NORMALIZED_CTE}
SELECT load_id, platform_id, store_id, product_name, barcode, image_url, stock, item_id, rpc, account, page_id, pos,
       n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY load_id, platform_id, store_id ORDER BY {_OBS_ORDER_DESC}) AS rn,
         count(*) OVER (PARTITION BY load_id, platform_id, store_id) AS n_rows
  FROM obs) WHERE rn = 1
"""

STOCK_HISTORY = f"""
WITH {NORMALIZED_CTE},
o AS (SELECT *, lag(stock) OVER w AS prev_stock, row_number() OVER w AS rn FROM obs
      WINDOW w AS (PARTITION BY platform_id, store_id ORDER BY fetched_at, page_no, pos, page_id))
SELECT platform_id, store_id, fetched_at, load_id, page_id, pos, stock, prev_stock FROM o
WHERE rn = 1 OR stock IS DISTINCT FROM prev_stock
"""

MOST_UPDATED_PRODUCTS = f"""
WITH {NORMALIZED_CTE},
o AS (SELECT *, lag(stock) OVER w AS prev_stock, row_number() OVER w AS rn FROM obs
      WINDOW w AS (PARTITION BY platform_id, store_id ORDER BY fetched_at, page_no, pos, page_id)),
c AS (SELECT platform_id, store_id, count(*) FILTER (WHERE rn > 1 AND stock IS DISTINCT FROM prev_stock) AS changes,
             count(*) AS observations FROM o GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, store_id, platform_id) AS INTEGER) AS rank,
       platform_id, store_id, changes, observations
FROM c WHERE changes > 0 ORDER BY changes DESC, store_id, platform_id LIMIT 20
"""

CATALOG_VERSIONS = f"""
WITH {NORMALIZED_CTE},
o AS (SELECT *, CASE WHEN row_number() OVER w = 1
                       OR product_name IS DISTINCT FROM lag(product_name) OVER w
                       OR barcode IS DISTINCT FROM lag(barcode) OVER w
                       OR image_url IS DISTINCT FROM lag(image_url) OVER w
                       OR stock IS DISTINCT FROM lag(stock) OVER w THEN 1 ELSE 0 END AS chg
      FROM obs WINDOW w AS (PARTITION BY platform_id, store_id ORDER BY fetched_at, page_no, pos, page_id)),
v AS (SELECT *, sum(chg) OVER (PARTITION BY platform_id, store_id ORDER BY fetched_at, page_no, pos, page_id
                               ROWS UNBOUNDED PRECEDING) AS version_no FROM o),
g AS (SELECT platform_id, store_id, CAST(version_no AS INTEGER) AS version_no,
             arg_min(product_name, (fetched_at, page_no, pos, page_id)) AS product_name,
             arg_min(barcode, (fetched_at, page_no, pos, page_id)) AS barcode,
             arg_min(image_url, (fetched_at, page_no, pos, page_id)) AS image_url,
             arg_min(stock, (fetched_at, page_no, pos, page_id)) AS stock,
             min(fetched_at) AS valid_from, count(*) AS observations,
             arg_min(load_id, (fetched_at, page_no, pos, page_id)) AS load_id
      FROM v GROUP BY ALL)
SELECT platform_id, store_id, version_no, product_name, barcode, image_url, stock, valid_from,
       lead(valid_from) OVER (PARTITION BY platform_id, store_id ORDER BY version_no) AS valid_to,
       lead(valid_from) OVER (PARTITION BY platform_id, store_id ORDER BY version_no) IS NULL AS is_current,
       observations, load_id
FROM g
"""

_LATEST_OBS = f"""
latest AS (SELECT * FROM obs QUALIFY row_number() OVER (PARTITION BY platform_id, store_id
                                                         ORDER BY {_OBS_ORDER_DESC}) = 1)
"""

CATALOG_AS_OF = f"""
WITH {NORMALIZED_CTE},
t AS (SELECT to_timestamp((epoch_us(min(fetched_at)) + epoch_us(max(fetched_at))) // 2 / 1e6) AS t FROM api_pages),
obs_t AS (SELECT * FROM obs WHERE fetched_at <= (SELECT t FROM t))
SELECT platform_id, store_id, product_name, barcode, image_url, stock, item_id, rpc, load_id, fetched_at
FROM obs_t QUALIFY row_number() OVER (PARTITION BY platform_id, store_id ORDER BY {_OBS_ORDER_DESC}) = 1
"""

CATALOG_DRIFT = f"""
WITH {NORMALIZED_CTE}, {_LATEST_OBS},
stored AS (SELECT DISTINCT ON (platform_id, store_id) * FROM product_catalog),
j AS (SELECT coalesce(c.platform_id, l.platform_id) AS platform_id, coalesce(c.store_id, l.store_id) AS store_id,
             c.platform_id IS NOT NULL AS in_c, l.platform_id IS NOT NULL AS in_l,
             list_filter([CASE WHEN c.product_name IS DISTINCT FROM l.product_name THEN 'product_name' END,
                          CASE WHEN c.barcode IS DISTINCT FROM l.barcode THEN 'barcode' END,
                          CASE WHEN c.image_url IS DISTINCT FROM l.image_url THEN 'image_url' END,
                          CASE WHEN c.stock IS DISTINCT FROM l.stock THEN 'stock' END,
                          CASE WHEN c.item_id IS DISTINCT FROM l.item_id THEN 'item_id' END,
                          CASE WHEN c.rpc IS DISTINCT FROM l.rpc THEN 'rpc' END], lambda x: x IS NOT NULL) AS diffs
      FROM stored c FULL JOIN latest l ON c.platform_id = l.platform_id AND c.store_id = l.store_id)
SELECT platform_id, store_id,
       CASE WHEN NOT in_l THEN 'catalog_only' WHEN NOT in_c THEN 'pages_only' ELSE 'different' END AS kind,
       CASE WHEN in_c AND in_l THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_fields
FROM j WHERE NOT (in_c AND in_l) OR len(diffs) > 0
"""

DELISTED_PRODUCTS = f"""
WITH {NORMALIZED_CTE},
a AS (SELECT max(fetched_at) AS as_of FROM api_pages),
seen AS (SELECT platform_id, store_id, max(fetched_at) AS last_seen FROM obs, a WHERE fetched_at <= a.as_of GROUP BY ALL)
SELECT c.platform_id, product_name, barcode, image_url, stock, c.store_id, item_id, rpc, load_id, loaded_at, s.last_seen
FROM product_catalog c LEFT JOIN seen s ON c.platform_id = s.platform_id AND c.store_id = s.store_id, a
WHERE s.last_seen IS NULL OR s.last_seen <= a.as_of - INTERVAL 7 DAY
"""

APPROX_DISTINCT_PRODUCTS_EXACT = f"""
WITH {NORMALIZED_CTE}
SELECT store_id, account, count(DISTINCT platform_id) AS distinct_products, count(*) AS observations
FROM obs GROUP BY GROUPING SETS ((store_id, account), (store_id))
"""


def _merged_catalog(platforms_sql: str, candidates: str = "obs") -> str:
    return f"""
winners AS (SELECT * FROM {candidates} WHERE store_id IN ({platforms_sql})
            QUALIFY row_number() OVER (PARTITION BY platform_id, store_id ORDER BY {_OBS_ORDER_DESC}) = 1),
stored AS (SELECT DISTINCT ON (platform_id, store_id) * FROM product_catalog),
merged AS (
  SELECT platform_id, product_name, barcode, image_url, stock, store_id, item_id, rpc, load_id,
         landed_at AS loaded_at FROM winners
  UNION ALL
  SELECT platform_id, product_name, barcode, image_url, stock, store_id, item_id, rpc, load_id, loaded_at
  FROM stored s
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.platform_id = s.platform_id AND w.store_id = s.store_id))
"""


_MERGED_OUT = ("SELECT platform_id, product_name, barcode, image_url, stock, store_id, item_id, rpc, load_id, "
               "loaded_at FROM merged")

SYNC_SHOPEE = f"WITH {NORMALIZED_CTE}, {_merged_catalog(chr(39) + 'shopee' + chr(39))} {_MERGED_OUT}"
SYNC_LAZADA = f"WITH {NORMALIZED_CTE}, {_merged_catalog(chr(39) + 'lazada' + chr(39))} {_MERGED_OUT}"
SYNC_REDMART = f"WITH {NORMALIZED_CTE}, {_merged_catalog(chr(39) + 'redmart' + chr(39))} {_MERGED_OUT}"
SYNC_ALL_ECOMMERCE = f"WITH {NORMALIZED_CTE}, {_merged_catalog(chr(39) + 'shopee' + chr(39) + ', ' + chr(39) + 'lazada' + chr(39) + ', ' + chr(39) + 'redmart' + chr(39))} {_MERGED_OUT}"

_LATEST_LOADS = """
latest_loads AS (SELECT account, arg_max(load_id, (started_at, load_id)) AS load_id FROM sync_runs
                 WHERE status = 'SUCCESS' AND job_name <> 'order_scan' GROUP BY account),
batch AS (SELECT * FROM normalized WHERE load_id IN (SELECT load_id FROM latest_loads)),
batch_obs AS (SELECT * FROM batch WHERE platform_id IS NOT NULL)
"""

UPSERT_CATALOG = (f"WITH {NORMALIZED_CTE}, {_LATEST_LOADS}, "
                  f"{_merged_catalog(chr(39) + 'shopee' + chr(39) + ', ' + chr(39) + 'lazada' + chr(39) + ', ' + chr(39) + 'redmart' + chr(39), 'batch_obs')} {_MERGED_OUT}")

FULL_REFRESH_CATALOG = f"""
WITH {NORMALIZED_CTE}, {_LATEST_LOADS}
SELECT platform_id, product_name, barcode, image_url, stock, store_id, item_id, rpc, load_id,
       landed_at AS loaded_at FROM batch_obs
QUALIFY row_number() OVER (PARTITION BY platform_id, store_id ORDER BY {_OBS_ORDER_DESC}) = 1
"""

RUN_CHECKS_ON_BATCH = (f"WITH {NORMALIZED_CTE}, {_LATEST_LOADS}, "
                       "checked AS (SELECT * FROM batch_obs QUALIFY row_number() OVER (PARTITION BY platform_id, "
                       f"store_id ORDER BY {_OBS_ORDER_DESC}) = 1 UNION ALL SELECT * FROM batch WHERE platform_id IS NULL), "
                       + _CHECK_COUNTS.format(rows="checked") + _NOT_EMPTY_ROWS + " UNION ALL " + _REQUIRED_ROWS)

LOAD_SUMMARY = f"""
WITH {NORMALIZED_CTE},
p AS (SELECT load_id, count(*) AS pages, count(*) FILTER (WHERE status <> 'ok') AS pages_failed
      FROM classified GROUP BY load_id),
r AS (SELECT load_id, count(*) FILTER (WHERE platform_id IS NOT NULL) AS rows_loaded,
             count(*) FILTER (WHERE platform_id IS NULL) AS rows_rejected FROM normalized GROUP BY load_id)
SELECT s.load_id, s.platform, s.account, s.status, 'products' AS table_name,
  coalesce(p.pages, 0) AS pages, coalesce(p.pages_failed, 0) AS pages_failed,
  coalesce(r.rows_loaded, 0) AS rows_loaded, coalesce(r.rows_rejected, 0) AS rows_rejected
FROM sync_runs s LEFT JOIN p USING (load_id) LEFT JOIN r USING (load_id) WHERE s.job_name <> 'order_scan'
"""

_LIST_ITEMS = f"""
{PAGE_STATUS_CTE},
list_pages AS (SELECT *, CASE WHEN json_type(payload) = 'ARRAY' THEN CAST(payload AS JSON[]) ELSE CAST([] AS JSON[]) END
                         AS elems
               FROM classified WHERE platform = 'shopee' AND resource = 'item_list' AND status = 'ok'),
list_elements AS (SELECT load_id, account, page_id, page_no, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos,
                         unnest(elems) AS e FROM list_pages),
active AS (SELECT load_id, account, page_id, page_no, pos, {_pint('$.item_id')} AS item_id FROM list_elements
           WHERE {_pint('$.item_id')} IS NOT NULL
             AND ({_ptext('$.item_status')} IS NULL OR {_ptext('$.item_status')} = 'NORMAL'))
"""

FILTER_ACTIVE_ITEM_IDS = f"WITH {_LIST_ITEMS} SELECT load_id, account, page_id, page_no, pos, item_id FROM active"

def _kept_pages_cte() -> str:
    body = TRUNCATE_PAGE_CHAIN.strip()
    assert body.startswith("WITH")
    return "truncated AS (" + body + ")"


SCAN_SHOPEE_ITEM_IDS = f"""
WITH {_LIST_ITEMS}, {_kept_pages_cte()}
SELECT load_id, account, page_id, page_no, pos, item_id FROM active
WHERE page_id IN (SELECT page_id FROM truncated WHERE status = 'ok')
"""

BATCH_ITEM_IDS = f"""
WITH {_LIST_ITEMS}, {_kept_pages_cte()},
ids AS (SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY page_no, pos) - 1 AS idx FROM active
        WHERE page_id IN (SELECT page_id FROM truncated WHERE status = 'ok'))
SELECT load_id, max(account) AS account, CAST(idx // 50 AS BIGINT) AS batch_no, CAST(count(*) AS INTEGER) AS n_ids,
       string_agg(CAST(item_id AS VARCHAR), ',' ORDER BY idx) AS item_id_list,
       'false' AS need_tax_info, 'false' AS need_complaint_policy
FROM ids GROUP BY load_id, idx // 50
"""

LOOKUP_ITEM_DETAILS = f"""
WITH {ELEMENTS_CTE}, {_kept_pages_cte().replace('WITH', 'WITH', 1)},
listed_pages AS (SELECT page_id FROM truncated WHERE status = 'ok' AND resource = 'item_list'),
lp AS (SELECT *, CASE WHEN json_type(payload) = 'ARRAY' THEN CAST(payload AS JSON[]) ELSE CAST([] AS JSON[]) END AS elems
       FROM classified WHERE platform = 'shopee' AND resource = 'item_list' AND status = 'ok'
         AND page_id IN (SELECT page_id FROM listed_pages)),
le AS (SELECT load_id, account, unnest(elems) AS e FROM lp),
listed AS (SELECT load_id, {_pint('$.item_id')} AS item_id, max(account) AS account, count(*) AS n_listed FROM le
           WHERE {_pint('$.item_id')} IS NOT NULL
             AND ({_ptext('$.item_status')} IS NULL OR {_ptext('$.item_status')} = 'NORMAL') GROUP BY ALL),
details AS (SELECT load_id, {_pint('$.item_id')} AS item_id, count(*) AS n_details FROM elements
            WHERE platform = 'shopee' AND {_pint('$.item_id')} IS NOT NULL GROUP BY ALL)
SELECT l.load_id, l.item_id, l.account, l.n_listed, coalesce(d.n_details, 0) AS n_details,
       coalesce(d.n_details, 0) > 0 AS found
FROM listed l LEFT JOIN details d USING (load_id, item_id)
"""

_ORDERS = f"""
{PAGE_STATUS_CTE},
order_pages AS (SELECT *, CASE WHEN json_type(payload) = 'ARRAY' THEN CAST(payload AS JSON[]) ELSE CAST([] AS JSON[]) END
                          AS elems
                FROM classified WHERE platform = 'shopee' AND resource = 'orders' AND status = 'ok'),
oe AS (SELECT page_id, account, fetched_at, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos,
              unnest(elems) AS e FROM order_pages),
order_obs AS (SELECT page_id, account, fetched_at, pos, {_ptext('$.order_sn')} AS order_sn,
                     {_ptext('$.order_status')} AS order_status,
                     to_timestamp({_pint('$.create_time')}) AS create_time FROM oe
              WHERE {_ptext('$.order_sn')} IS NOT NULL),
latest_orders AS (
  SELECT order_sn, arg_max(account, (fetched_at, page_id, pos)) AS account,
         arg_max(order_status, (fetched_at, page_id, pos)) AS order_status,
         arg_max(create_time, (fetched_at, page_id, pos)) AS create_time,
         min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS observations,
         arg_max(fetched_at, (fetched_at, page_id, pos)) AS seen_at
  FROM order_obs GROUP BY order_sn)
"""

LATEST_ORDER_STATUS = (f"WITH {_ORDERS} SELECT order_sn, account, order_status, create_time, first_seen, last_seen, "
                       "observations FROM latest_orders")

DAILY_ORDER_COUNTS = (f"WITH {_ORDERS} SELECT account, CAST(timezone('UTC', create_time) AS DATE) AS day, order_status, "
                      "count(DISTINCT order_sn) AS orders FROM latest_orders WHERE create_time IS NOT NULL GROUP BY ALL")

ORDER_STATUS_TRANSITIONS = f"""
WITH {_ORDERS},
t AS (SELECT order_sn, order_status AS to_status,
             lag(order_status) OVER (PARTITION BY order_sn ORDER BY fetched_at, page_id, pos) AS from_status,
             row_number() OVER (PARTITION BY order_sn ORDER BY fetched_at, page_id, pos) AS rn FROM order_obs)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_sn) AS orders FROM t
WHERE rn > 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL
"""

SCAN_SHOPEE_ORDERS = (f"WITH {_ORDERS} SELECT account, order_sn, order_status, create_time, seen_at "
                      "FROM latest_orders")

QUERIES.update({
    "normalize_shopee": NORMALIZE_SHOPEE,
    "normalize_lazada": NORMALIZE_LAZADA,
    "normalize_redmart": NORMALIZE_REDMART,
    "evolve_schema": EVOLVE_SCHEMA,
    "dedupe_by_key": DEDUPE_BY_KEY,
    "stock_history": STOCK_HISTORY,
    "most_updated_products": MOST_UPDATED_PRODUCTS,
    "catalog_versions": CATALOG_VERSIONS,
    "catalog_as_of": CATALOG_AS_OF,
    "catalog_drift": CATALOG_DRIFT,
    "delisted_products": DELISTED_PRODUCTS,
    "filter_active_item_ids": FILTER_ACTIVE_ITEM_IDS,
    "scan_shopee_item_ids": SCAN_SHOPEE_ITEM_IDS,
    "batch_item_ids": BATCH_ITEM_IDS,
    "lookup_item_details": LOOKUP_ITEM_DETAILS,
    "latest_order_status": LATEST_ORDER_STATUS,
    "daily_order_counts": DAILY_ORDER_COUNTS,
    "order_status_transitions": ORDER_STATUS_TRANSITIONS,
    "scan_shopee_orders": SCAN_SHOPEE_ORDERS,
})


_SCAN_PRODUCTS = f"""
WITH {NORMALIZED_CTE}, {_kept_pages_cte()}
SELECT {NORMALIZED_COLUMNS_SQL} FROM normalized
WHERE store_id = '{{platform}}' AND page_id IN (SELECT page_id FROM truncated WHERE status = 'ok')
"""

SCAN_LAZADA_PRODUCTS = _SCAN_PRODUCTS.format(platform="lazada")
SCAN_REDMART_PRODUCTS = _SCAN_PRODUCTS.format(platform="redmart")

SCAN_SHOPEE_PRODUCTS = f"""
WITH {NORMALIZED_CTE}, listed AS ({SCAN_SHOPEE_ITEM_IDS.strip()})
SELECT {NORMALIZED_COLUMNS_SQL} FROM normalized n
WHERE store_id = 'shopee' AND EXISTS (SELECT 1 FROM listed l WHERE l.load_id = n.load_id AND l.item_id = n.item_id)
"""

UNNEST_PRODUCTS = f"""
WITH {ELEMENTS_CTE}
SELECT page_id, load_id, platform, account, fetched_at, page_no, pos, CAST(e AS VARCHAR) AS product FROM elements
"""

QUERIES.update({
    "scan_lazada_products": SCAN_LAZADA_PRODUCTS,
    "scan_redmart_products": SCAN_REDMART_PRODUCTS,
    "scan_shopee_products": SCAN_SHOPEE_PRODUCTS,
})


STREAM_PAGE_HEALTH = f"""
WITH {PAGE_STATUS_CTE}
SELECT account, date_trunc('hour', timezone('UTC', fetched_at)) AS window_start, count(*) AS pages,
       count(*) FILTER (WHERE status <> 'ok') AS failed
FROM classified GROUP BY ALL
"""

STREAM_STOCK_ALERTS = f"""
WITH {NORMALIZED_CTE},
o AS (SELECT *, lag(stock) OVER w AS prev_stock, row_number() OVER w AS rn FROM obs
      WINDOW w AS (PARTITION BY platform_id, store_id ORDER BY fetched_at, page_no, pos, page_id))
SELECT platform_id, store_id, fetched_at, load_id, page_id, pos, prev_stock FROM o
WHERE stock = 0 AND (rn = 1 OR prev_stock IS DISTINCT FROM 0)
"""

STREAM_LOAD_SUMMARY = f"SELECT * FROM ({LOAD_SUMMARY}) WHERE pages > 0"

CATALOG_DIFF_BETWEEN_LOADS = f"""
WITH per_load AS ({DEDUPE_BY_KEY.strip()}),
loads AS (SELECT account, load_id, lag(load_id) OVER (PARTITION BY account ORDER BY started_at, load_id) AS prev_load_id
          FROM sync_runs WHERE status = 'SUCCESS' AND job_name <> 'order_scan'),
pairs AS (SELECT * FROM loads WHERE prev_load_id IS NOT NULL),
cur AS (SELECT p.account, p.load_id, p.prev_load_id, d.platform_id, d.store_id, d.product_name, d.barcode,
               d.image_url, d.stock FROM pairs p JOIN per_load d ON d.load_id = p.load_id),
prv AS (SELECT p.account, p.load_id, p.prev_load_id, d.platform_id, d.store_id, d.product_name, d.barcode,
               d.image_url, d.stock FROM pairs p JOIN per_load d ON d.load_id = p.prev_load_id),
j AS (SELECT coalesce(c.account, v.account) AS account, coalesce(c.load_id, v.load_id) AS load_id,
             coalesce(c.prev_load_id, v.prev_load_id) AS prev_load_id,
             coalesce(c.platform_id, v.platform_id) AS platform_id, coalesce(c.store_id, v.store_id) AS store_id,
             CASE WHEN v.platform_id IS NULL THEN 'added' WHEN c.platform_id IS NULL THEN 'removed'
                  WHEN c.product_name IS DISTINCT FROM v.product_name OR c.barcode IS DISTINCT FROM v.barcode
                    OR c.image_url IS DISTINCT FROM v.image_url OR c.stock IS DISTINCT FROM v.stock
                  THEN 'changed' END AS change
      FROM cur c FULL JOIN prv v ON c.load_id = v.load_id AND c.platform_id = v.platform_id
                                AND c.store_id = v.store_id)
SELECT * FROM j WHERE change IS NOT NULL
"""

CATALOG_GROWTH = f"""
WITH {NORMALIZED_CTE},
spans AS (SELECT platform_id, store_id, min(fetched_at) AS f, max(fetched_at) AS l FROM obs GROUP BY ALL),
days AS (SELECT store_id, CAST(timezone('UTC', f) AS DATE) AS day, 1 AS n_new, 0 AS n_last FROM spans
         UNION ALL SELECT store_id, CAST(timezone('UTC', l) AS DATE), 0, 1 FROM spans)
SELECT store_id, day, CAST(sum(n_new) AS BIGINT) AS new_products, CAST(sum(n_last) AS BIGINT) AS last_seen_products
FROM days GROUP BY ALL
"""

QUERIES.update({
    "stream_quarantine": QUARANTINE_BAD_PAGES,
    "stream_page_health": STREAM_PAGE_HEALTH,
    "stream_order_status": LATEST_ORDER_STATUS,
    "stream_load_summary": STREAM_LOAD_SUMMARY,
    "stream_stock_alerts": STREAM_STOCK_ALERTS,
    "stream_sync": SYNC_ALL_ECOMMERCE,
    "catalog_diff_between_loads": CATALOG_DIFF_BETWEEN_LOADS,
    "catalog_growth": CATALOG_GROWTH,
})


FOLLOW_CURSOR_CHAIN = f"""
WITH RECURSIVE {PAGE_STATUS_CTE},
cur AS (
  SELECT page_id, load_id, account, fetched_at, {_int("params['offset']")} AS off,
    CASE WHEN status = 'ok' AND {_jtype('j', '$.response.has_next_page')} = 'BOOLEAN'
              AND json_extract_string(j, '$.response.has_next_page') = 'true'
         THEN coalesce({_int(_jtext('j', '$.response.next_offset'))}, {_int("params['offset']")} + 50) END AS nxt
  FROM classified WHERE platform = 'shopee' AND resource = 'item_list'),
rep AS (SELECT * FROM cur WHERE off IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY load_id, off ORDER BY fetched_at DESC, page_id DESC) = 1),
walk(load_id, account, hop, page_id, off, nxt, visited) AS (
  SELECT load_id, account, 0, page_id, off, nxt, [off] FROM rep WHERE off = 0
  UNION ALL
  SELECT r.load_id, r.account, w.hop + 1, r.page_id, r.off, r.nxt, list_append(w.visited, r.off)
  FROM walk w JOIN rep r ON r.load_id = w.load_id AND r.off = w.nxt
  WHERE NOT list_contains(w.visited, w.nxt))
SELECT load_id, account, CAST(hop AS INTEGER) AS hop, page_id, off AS "offset", nxt AS next_offset,
  (nxt IS NULL OR list_contains(visited, nxt)
   OR NOT EXISTS (SELECT 1 FROM rep r WHERE r.load_id = walk.load_id AND r.off = walk.nxt)) AS ended
FROM walk
"""

STOCK_OUTAGE_PERIODS = f"""
WITH {NORMALIZED_CTE},
o AS (SELECT *, stock = 0 AS z, lag(stock = 0) OVER w AS pz FROM obs WHERE stock IS NOT NULL
      WINDOW w AS (PARTITION BY platform_id, store_id ORDER BY fetched_at, page_no, pos, page_id)),
s AS (SELECT *, sum(CASE WHEN z AND NOT coalesce(pz, false) THEN 1 ELSE 0 END)
                OVER (PARTITION BY platform_id, store_id ORDER BY fetched_at, page_no, pos, page_id
                      ROWS UNBOUNDED PRECEDING) AS period FROM o),
p AS (SELECT platform_id, store_id, CAST(period AS INTEGER) AS period_no,
             min(fetched_at) FILTER (WHERE z) AS started_at, min(fetched_at) FILTER (WHERE NOT z) AS ended_at,
             count(*) FILTER (WHERE z) AS zero_sightings
      FROM s WHERE period > 0 GROUP BY ALL)
SELECT platform_id, store_id, period_no, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 3.6e9 AS hours_out, zero_sightings
FROM p
"""

QUERIES.update({
    "follow_cursor_chain": FOLLOW_CURSOR_CHAIN,
    "stock_outage_periods": STOCK_OUTAGE_PERIODS,
})
