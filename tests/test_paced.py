"""Paced sending against a made-up marketplace; its accounts, keys and answers are invented for the test."""

from shelfsync.session import new_work_dir
from shelfsync.sources.paced import Pace, pause_ms, send_paced


def ticking():
    """A clock that only sleeping moves, made within a function so that it travels to the tasks whole."""
    class Clock:
        time = 5_000

        def now_ms(self):
            return self.time

        def sleep_ms(self, duration):
            self.time += duration
    return Clock()


def test_pace_fills_every_second_and_no_more():
    clock, pace = ticking(), Pace(3)
    assert [pace.wait(clock) for _ in range(7)] == [5000] * 3 + [6000] * 3 + [7000]
    pace.free_at = 9_500
    assert pace.wait(clock) == 9_500


def test_demanded_pauses_are_read():
    assert pause_ms("3", 0, 7) == 3000
    assert pause_ms("Thu, 01 Jan 1970 00:00:09 GMT", 4_000, 7) == 5000
    assert [pause_ms(text, 0, 7) for text in (None, "", "soon")] == [7, 7, 7]


def test_answered_requests_are_not_sent_again(spark):
    def shop(answers):
        class Shop:
            retry_after = None

            def __call__(self, method, url, params):
                assert params["sign"] and url == "https://shop.example/rest/x"
                status = answers[params["n"]]
                if status is None:
                    raise TimeoutError("slow")
                return status, params["timestamp"]
        return Shop()

    requests = spark.createDataFrame([(i, "a", "lazada", "GET", f"https://shop.example/rest/x?n={i}", None) for i in range(1, 5)],
                                     "request_id bigint, account string, platform string, method string, url string, params map<string,string>")
    accounts = spark.createDataFrame([("a", "7", None, None)], "account string, app_key string, partner_id bigint, shop_id bigint")
    path = new_work_dir(spark, "paced")

    def send(answers, clock):
        rows = send_paced(spark, requests, accounts, lambda account: ("made-up", None), path, transport=shop(answers), clock=clock, tasks=2, max_attempts=2)
        return sorted((r.request_id, r.attempt, r.http_status or 0, r.sent_ms, r.body == str(r.sent_ms)) for r in rows.collect())

    first = send({"1": 200, "2": 500, "3": None, "4": 404}, ticking())
    assert first == [(1, 1, 200, 5000, True), (2, 1, 500, 5000, True), (2, 2, 500, 6000, True), (3, 1, 0, 8000, False), (3, 2, 0, 9000, False), (4, 1, 404, 11000, True)]
    again = send({"2": 200, "3": 200, "4": 200}, ticking())
    assert len(again) == 9 and {r[0] for r in again if r[2] == 200} == {1, 2, 3, 4}
