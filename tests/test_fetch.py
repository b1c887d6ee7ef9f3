"""The parallel fetcher against a made-up in-memory API."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from chatframes.sources import fetch as FX


def body(items, next_cursor, ok=True):
    doc = {"ok": ok, "messages": items}
    if next_cursor is not None:
        doc["response_metadata"] = {"next_cursor": next_cursor}
    return json.dumps(doc)


class FakeApi:
    """Made-up API: per target, a dict from cursor to a list of responses
    served in turn (so a 429 can be followed by a 200)."""

    def __init__(self, script):
        self.script = script

    def __call__(self, req: FX.Request) -> FX.Response:
        answers = self.script[(req.workspace, req.channel_id)].get(req.cursor)
        if answers is None:
            raise FX.NoResponse()
        return answers[min(req.attempt, len(answers) - 1)]


SCRIPT = {
    # three pages, with a rate limit on the second request
    ("w1", "C1"): {"": [FX.Response(200, body([{"text": "a"}], "c1"))],
                   "c1": [FX.Response(429, None, 0.0), FX.Response(200, body([{"text": "b"}], "c2"))],
                   "c2": [FX.Response(200, body([{"text": "c"}], ""))]},
    # the second page hands back the first cursor: a loop
    ("w1", "C2"): {"": [FX.Response(200, body([], "x1"))],
                   "x1": [FX.Response(200, body([], "x1"))]},
    # a server error ends the pull
    ("w2", "C3"): {"": [FX.Response(500, None)]},
    # rate limited forever: bounded retries
    ("w2", "C4"): {"": [FX.Response(429, None, 0.0)]},
    # ok false ends the pull
    ("w2", "C5"): {"": [FX.Response(200, json.dumps({"ok": False, "error": "not_in_channel"}))]},
}


def targets(spark):
    rows = [("history_pages", ws, ch, 0, "") for ws, ch in SCRIPT]
    return spark.createDataFrame(rows, FX.TARGET_SCHEMA)


def test_walk_follows_cursors_and_stops(spark):
    got = FX.fetch_pages(targets(spark), FakeApi(SCRIPT), max_retries=3).collect()
    by_target = {}
    for r in got:
        by_target.setdefault(r.channel_id, []).append((r.page_no, r.cursor, r.status))
    for v in by_target.values():
        v.sort()
    assert by_target["C1"] == [(0, "", 200), (1, "c1", 200), (1, "c1", 429), (2, "c2", 200)]
    assert by_target["C2"] == [(0, "", 200), (1, "x1", 200)]
    assert by_target["C3"] == [(0, "", 500)]
    assert by_target["C4"] == [(0, "", 429)] * 4
    assert by_target["C5"] == [(0, "", 200)]


def test_landing_ids_are_stable_across_runs(spark):
    a = {r.page_id for r in FX.fetch_pages(targets(spark), FakeApi(SCRIPT)).collect()}
    b = {r.page_id for r in FX.fetch_pages(targets(spark), FakeApi(SCRIPT)).collect()}
    assert a == b


def test_network_failures_are_retried_and_then_land_a_row():
    # Made-up network: the first two calls fail, and later the second page never answers.
    calls, pauses = [], []

    def transport(req):
        calls.append(req.cursor)
        if len(calls) <= 2 or req.cursor == "c1":
            raise FX.NoResponse()
        return FX.Response(200, body([], "c1"))

    rows = list(FX.walk_target(transport, "history_pages", "w1", "C1", max_retries=3, sleep=pauses.append))
    assert [(r["page_no"], r["status"], r["body"] is None) for r in rows] == [(0, 200, False), (1, FX.NO_RESPONSE, True)]
    assert calls == [""] * 3 + ["c1"] * 4 and pauses == [1, 2, 1, 2, 4]


def test_resumed_pull_takes_new_ids_and_never_repeats_a_stored_page(spark):
    # Made-up landing: page 1 was rate limited. Its answer then points back to the first page.
    rows = [("history_pages", 1, "w1", "C1", 0, "", 200, body([], "c1")),
            ("history_pages", 2, "w1", "C1", 1, "c1", 429, None),
            ("history_pages", 3, "w1", "C2", 0, "", 200, body([], "d1")),
            ("history_pages", 4, "w1", "C2", 1, "d1", 200, body([], "d2"))]
    landed = spark.createDataFrame(rows, "source string, page_id bigint, workspace string, channel_id string, "
                                         "page_no int, cursor string, status int, body string") \
        .withColumn("fetched_at", F.timestamp_seconds(F.col("page_id")))
    api = FakeApi({("w1", "C1"): {"c1": [FX.Response(500, None), FX.Response(200, body([], "c2"))],
                                  "c2": [FX.Response(200, body([], "c1"))]},
                   ("w1", "C2"): {"d2": [FX.Response(200, body([], "d1"))]}})
    got = FX.fetch_pages(FX.resume_targets(landed), api).collect()
    assert sorted((r.channel_id, r.page_no, r.cursor, r.status) for r in got) == [
        ("C1", 1, "c1", 200), ("C1", 2, "c2", 200), ("C2", 2, "d2", 200)]
    first = FX.landing_id(FX.Request("history_pages", "w1", "C1", 1, "c1", 0))
    assert first not in {r.page_id for r in got}


def test_resume_starts_after_the_last_landed_page(spark):
    # Made-up landing: C1 stopped after page 1 with a fresh cursor; C3 got a 500.
    rows = [("history_pages", 1, "w1", "C1", 0, "", 200, "2019-01-07 00:00:00", body([], "c1")),
            ("history_pages", 2, "w1", "C1", 1, "c1", 200, "2019-01-07 00:00:01", body([], "c2")),
            ("history_pages", 3, "w2", "C3", 0, "", 500, "2019-01-07 00:00:02", None),
            ("history_pages", 4, "w1", "C2", 0, "", 200, "2019-01-07 00:00:03", body([], ""))]
    landed = spark.createDataFrame(rows, "source string, page_id bigint, workspace string, "
                                         "channel_id string, page_no int, cursor string, status int, "
                                         "fetched_at string, body string") \
        .withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = sorted(tuple(r)[:5] for r in FX.resume_targets(landed).collect())
    assert got == [("history_pages", "w1", "C1", 2, "c2"), ("history_pages", "w2", "C3", 0, "")]


def test_http_transport_builds_requests_without_leaking_tokens():
    seen = []

    def opener(url, headers, timeout):
        seen.append((url, headers, timeout))
        return 429, b'{"ok":false,"error":"ratelimited"}', {"Retry-After": "3"}

    # A made-up token for the test.
    transport = FX.HttpTransport("https://api.chat.invalid/api", lambda ws: f"tok-{ws}", opener)
    resp = transport(FX.Request("history_pages", "w1", "C1", 2, "abc=", 0))
    url, headers, timeout = seen[0]
    assert url == "https://api.chat.invalid/api/conversations.history?channel=C1&cursor=abc%3D&limit=1000"
    assert headers == {"Authorization": "Bearer tok-w1"} and "tok-" not in url
    assert timeout == 60 and resp.status == 429 and resp.retry_after == 3.0
    transport(FX.Request("team_pages", "w1", "", 0, "", 0))
    assert seen[1][0] == "https://api.chat.invalid/api/team.info" and seen[1][2] == 5
