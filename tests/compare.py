"""Compare result rows as multisets after normalizing types."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["api_pages", "product_catalog", "sync_runs", "seller_accounts", "pending_requests"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def spark_rows(df, columns) -> Counter:
    return rows_of([r.asDict(recursive=True) for r in df.collect()], columns)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def duckdb_rows(root: str, sql: str, columns) -> Counter:
    return rows_of(duckdb_frame(root, sql).to_dict("records"), columns)


def assert_same(got: Counter, want: Counter, name: str) -> None:
    if got == want:
        return
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    raise AssertionError(f"{name}: {sum((got - want).values())} unexpected rows, {sum((want - got).values())} "
                         f"missing rows\nunexpected: {extra}\nmissing: {missing}")
