"""Build small landed-page tables for tests. All bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from shelfsync.schemas import API_PAGES

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def page(page_id, platform, resource, body, *, load_id="L1", account="acc", page_no=1, params=None,
         fetched_at=None, landed_at=None, transport_error=None):
    if body is not None and not isinstance(body, str):
        body = json.dumps(body)
    fetched = fetched_at or T0 + dt.timedelta(minutes=page_id)
    return (page_id, load_id, platform, account, resource, page_no, params or {}, fetched, landed_at or fetched,
            None if body is None else 200, body, transport_error)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, API_PAGES)
