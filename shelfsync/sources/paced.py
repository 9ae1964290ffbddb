"""Send waiting requests as fast as each account's rate limit allows.

A marketplace counts calls per account, so all requests of an account are sent by one task, in
order of ``request_id``; accounts run beside each other. A task keeps only the times of an
account's last calls, however many requests wait. A refused call (HTTP 429) is repeated once the
demanded pause is over, and nothing else of the account is sent in between.

Calls are written to a table and read back. A later run into the same table leaves out requests that were
answered with 200. If an executor is lost, its task runs again and repeats its calls, so only
requests that may be repeated should be sent this way; keep speculative execution off.
"""

from __future__ import annotations

import time
from collections import deque
from email.utils import parsedate_to_datetime
from urllib.parse import parse_qsl, urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators.signing import PARTNER_PREFIXES
from shelfsync.platforms import having
from shelfsync.session import ship_package
from shelfsync.sources.http import UrllibTransport
from shelfsync.sources.live import sign_lazada, sign_shopee
from shelfsync.sources.tables import read_parquet

CALLS = ("request_id bigint, attempt int, account string, http_status int, sent_ms bigint, body string, transport_error string")


class WallClock:
    def now_ms(self) -> int:
        return time.time_ns() // 1_000_000

    def sleep_ms(self, duration: int) -> None:
        time.sleep(duration / 1000)


class Pace:
    """Says when an account may call next: ``rate`` times in any second, and not before a pause is over."""

    def __init__(self, rate: int, free_at: int = 0):
        self.last, self.free_at = deque(maxlen=rate), free_at

    def wait(self, clock) -> int:
        """Sleep until a call is allowed; returns its time."""
        due = max(self.free_at, self.last[0] + 1000 if len(self.last) == self.last.maxlen else 0)
        while (now := clock.now_ms()) < due:
            clock.sleep_ms(due - now)
        self.last.append(now)
        return now


def pause_ms(retry_after: str | None, now_ms: int, default: int) -> int:
    """The pause that a ``Retry-After`` header demands, in seconds or as a date; ``default`` without a readable one."""
    text = (retry_after or "").strip()
    if text.isascii() and text.isdigit():
        return int(text) * 1000
    try:
        return max(0, int(parsedate_to_datetime(text).timestamp() * 1000) - now_ms)
    except (TypeError, ValueError):
        return default


def _signed(r, by_shop: bool, credentials, now_ms: int) -> dict:
    url = urlsplit(r.url)
    params = dict(parse_qsl(url.query, keep_blank_values=True)) | dict(r.params or {})
    secret, token = credentials(r.account)
    if not by_shop:
        return sign_lazada(url.path.partition("/rest")[2] or "/", params, r.app_key, secret, token, now_ms)
    shop = None if url.path.startswith(PARTNER_PREFIXES) else int(r.shop_id)
    return sign_shopee(url.path, params, int(r.partner_id), shop, secret, token, now_ms // 1000)


def _sender(rate: int, credentials, transport, clock, max_attempts: int):
    by_shop = set(having(signing="shop"))

    def calls(r, pace: Pace):
        for attempt in range(1, max_attempts + 1):
            sent = pace.wait(clock)
            status, body, error = None, None, None
            try:
                status, body = transport(r.method, r.url.partition("#")[0].partition("?")[0], _signed(r, r.platform in by_shop, credentials, sent))
            except Exception as err:
                error = f"{type(err).__name__}: {err}"
            yield r.request_id, attempt, r.account, status, sent, body, error
            if status is not None and status != 429 and status < 500:
                return
            backoff = 1000 * 2 ** min(attempt - 1, 6)
            now = clock.now_ms()
            pace.free_at = now + (pause_ms(getattr(transport, "retry_after", None), now, backoff) if status is not None else backoff)

    def run(batches):
        account, pace, out = None, None, []
        # What a lost attempt of this task has just sent still counts at the marketplace.
        start = clock.now_ms() + 1000 if TaskContext.get().attemptNumber() else 0
        for batch in batches:
            for r in batch.itertuples(index=False):
                if pace is None or r.account != account:
                    account, pace = r.account, Pace(rate, start)
                for call in calls(r, pace):
                    out.append(call)
                    if len(out) == 200:
                        yield _frame(out)
                        out = []
        yield _frame(out)
    return run


def _frame(calls: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(calls, columns=[c.split()[0] for c in CALLS.split(", ")])
    return frame.astype({"http_status": "Int32"})


def send_paced(spark: SparkSession, requests: DataFrame, accounts: DataFrame, credentials, path: str, rate: int = 10,
               transport=None, clock=None, tasks: int = 64, max_attempts: int = 10) -> DataFrame:
    """Send every request that ``path`` has no answer for, at most ``rate`` calls a second for an account.

    Returns all calls in the table at ``path``, one row each. Every attempt is signed anew with its
    sending time. Errors of the server and the network are repeated like refusals, after growing pauses;
    a request that ``max_attempts`` calls don't bring through is left to the next run.
    """
    ship_package(spark)
    answered = read_parquet(spark, path, CALLS, missing_ok=True).where(F.col("http_status") == 200)
    keys = accounts.select("account", "app_key", "partner_id", "shop_id")
    waiting = requests.select("request_id", "account", "platform", "method", "url", "params").join(answered, "request_id", "left_anti").join(keys, "account", "left")
    send = _sender(rate, credentials, transport or UrllibTransport(), clock or WallClock(), max_attempts)
    turns = waiting.repartition(tasks, "account").sortWithinPartitions("account", "request_id")
    turns.mapInPandas(send, CALLS).write.mode("append").parquet(path)
    return spark.read.schema(CALLS).parquet(path)
