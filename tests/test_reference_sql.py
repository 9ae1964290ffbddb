"""Each job with a reference query returns the same rows as the DuckDB statement of its rules.

Only the columns a statement returns are compared.
"""

import pytest
from shelfsync.plans import jobs
from tests.compare import duckdb_frame


def test_unnest_products_as_parsed_json(spark, sf001):
    import json

    from shelfsync.operators.reference_sql import UNNEST_PRODUCTS
    from tests.compare import duckdb_frame

    def canon(text):
        return json.loads(text)

    want = duckdb_frame(sf001, UNNEST_PRODUCTS)
    want_rows = {(r.page_id, r.pos): canon(r.product) for r in want.itertuples()}
    got_rows = {(r.page_id, r.pos): canon(r.product) for r in jobs.unnest_products(spark, sf001).collect()}
    assert got_rows == want_rows
