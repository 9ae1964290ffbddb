"""Physical plan shape: JVM-only JSON work, single scans, partial aggregation, partitioned windows."""

import re

import pytest

from shelfsync.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str, column: str | None = None) -> int:
    lines = [line for line in plan.split("\n") if re.search(rf"FileScan parquet .*{table}\.parquet", line)]
    return len([line for line in lines if column is None or re.search(rf"[\[,]{column}#", line)])


PAGE_JOBS = ["normalize_shopee", "normalize_lazada", "scan_lazada_products", "scan_redmart_products",
             "normalize_redmart", "unnest_products", "page_totals", "truncate_page_chain", "scan_shopee_item_ids",
             "batch_item_ids", "page_error_summary", "stock_history", "dedupe_by_key", "catalog_as_of",
             "most_updated_products", "catalog_diff_between_loads", "resume_stopped_scans"]


@pytest.mark.parametrize("name", PAGE_JOBS)
def test_page_jobs_stay_in_the_jvm_and_scan_once(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert _scans(plan, "api_pages", "body") == 1


@pytest.mark.parametrize("name", ["classify_shopee_pages", "classify_coded_pages", "split_pages"])
def test_classification_is_one_scan(spark, sf0001, name):
    from shelfsync.operators import pages
    from shelfsync.sources.tables import read_table
    out = getattr(pages, name)(read_table(spark, sf0001, "api_pages"))
    plan = _plan(out[1] if isinstance(out, tuple) else out)
    assert "EvalPython" not in plan and _scans(plan, "api_pages") == 1


def test_page_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(jobs.normalize_lazada(spark, sf0001))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "EqualTo(platform,lazada)" in scan and "EqualTo(resource,products)" in scan
    assert "transport_error" not in scan and "http_status" not in scan


def test_check_suite_is_one_scan(spark, sf0001):
    from shelfsync.operators import checks
    from shelfsync.sources.tables import read_table
    plan = _plan(checks.run_checks(read_table(spark, sf0001, "product_catalog")))
    assert _scans(plan, "product_catalog") == 1


def test_latest_per_key_combines_map_side(spark, sf0001):
    plan = _plan(jobs.catalog_as_of(spark, sf0001))
    assert "partial_max_by" in plan


@pytest.mark.parametrize("name", ["stock_history", "catalog_versions", "order_status_transitions",
                                  "top_stock_products", "batch_item_ids", "page_gaps"])
def test_windows_are_partitioned(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    windows = [line for line in plan.split("\n") if re.search(r"\bWindow \[", line)]
    assert windows and all("windowspecdefinition(" in w and not re.search(r"windowspecdefinition\(\w+#\d+ (ASC|DESC)", w)
                           for w in windows)
