"""Nested records, answers to mentions and membership periods against plain Python over the landed JSON."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatframes.operators import messages as M
from chatframes.operators import timeline
from chatframes.plans import outputs
from chatframes.plans import queries as Q

from tests.compare import assert_same_rows, json_norm, spark_rows
from tests.test_threads import MENTION, landed_messages, text_of

KEY = ["workspace", "channel_id", "page_no", "pos"]
FILE_TEXTS = {"filetype", "id", "title", "url_private", "external_type", "pretty_type", "name", "mimetype", "permalink", "mode"}
TIME = re.compile(r"(\d+)\.(\d{1,6})")


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def blocked_in(data_dir: str) -> set[str]:
    return {b.strip() for b in pq.read_table(f"{data_dir}/blocked_subtypes.parquet")["subtype"].to_pylist()}


def history(data_dir: str):
    for target, page_no, pos, m in landed_messages(data_dir, "history_pages", ["workspace", "channel_id"]):
        yield (*target, page_no, pos), m


def whole(value) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def part(m: dict, key: str) -> dict:
    return m[key] if isinstance(m.get(key), dict) else {}


def reactions(m: dict) -> list:
    def good(r) -> bool:
        return (isinstance(r, dict) and isinstance(r.get("name"), str) and isinstance(r.get("users"), list)
                and all(isinstance(u, str) for u in r["users"]))
    found = m.get("reactions")
    return [{"name": r["name"], "users": r["users"]} if good(r) else {"name": "", "users": []}
            for r in found] if isinstance(found, list) else []


def replies(m: dict) -> list:
    def good(r) -> bool:
        return isinstance(r, dict) and isinstance(r.get("ts"), str) and isinstance(r.get("user"), str)
    found = m.get("replies")
    return [{"ts": r["ts"], "user": r["user"]} if good(r) else {"ts": "", "user": ""}
            for r in found] if isinstance(found, list) else []


def mentions(m: dict, blocked: set[str]) -> list[str]:
    subtype = text_of(m, "subtype")
    texts = [(None, text_of(m, "text")), ("file_share", text_of(part(part(m, "file"), "initial_comment"), "comment")),
             ("file_comment", text_of(part(m, "comment"), "comment"))]
    return [i for own, text in texts if text and (subtype not in blocked or subtype == own) for i in MENTION.findall(text)]


def test_sieved_records_of_single_messages(spark, data_dir):
    blocked, expected = blocked_in(data_dir), []
    for key, m in history(data_dir):
        if m.get("type") != "message":
            continue
        subtype, found = text_of(m, "subtype"), mentions(m, blocked)
        post = {"type": "message", "text": text_of(m, "text", M.MISSING_TEXT), "ts": text_of(m, "ts", M.MISSING_TS), "mentions": found}
        attached = m.get("attachments") if isinstance(m.get("attachments"), list) else None
        lists = {"attachments": attached, "reactions": reactions(m), "replies": replies(m)}
        if subtype == "bot_message":
            expected.append((*key, "bot", post | lists | {
                "subtype": subtype, "username": text_of(m, "username"), "bot_id": text_of(m, "bot_id")}))
        if subtype is None and text_of(m, "bot_id") is None and attached is not None:
            expected.append((*key, "user_attachment", post | lists | {"user": text_of(m, "user")}))
        if subtype == "file_comment":
            comment = part(m, "comment")
            own = MENTION.findall(text_of(comment, "comment", ""))
            expected.append((*key, "file_comment", post | {
                "subtype": subtype, "user": text_of(comment, "user", M.MISSING_COMMENT_USER), "mentions": own,
                "reactions": reactions(comment), "comment": text_of(comment, "comment") if own or reactions(comment) else None}))
        if subtype not in ("bot_message", "file_share", "file_comment"):
            expected.append((*key, "other", m | ({"mentions": found} if found else {})))
    got = Q.sieved_records(spark, data_dir)
    assert got.columns == [*KEY, "bucket", "record"]
    assert_same_rows(spark_rows(got.filter("bucket != 'file_share'"), got.columns, ["record"]),
                     [(*row[:-1], json_norm(json.dumps(row[-1]))) for row in expected], data_dir)


def test_sieved_file_shares_and_nested_exports(spark, data_dir):
    """Shares with their files, and comments from anywhere in the channel."""
    blocked, comments, shares, expected = blocked_in(data_dir), defaultdict(list), [], []
    for key, m in sorted(history(data_dir), key=lambda x: x[0]):
        for kind, items in (("reaction", reactions(m)), ("reply", replies(m)), ("comment_reaction", reactions(part(m, "comment")))):
            expected += [(kind, *key, i, item) for i, item in enumerate(items)]
        if m.get("type") != "message":
            continue
        file, comment = part(m, "file"), part(m, "comment")
        if m.get("subtype") == "file_comment" and isinstance(file.get("id"), str):
            good = isinstance(comment.get("id"), str) and whole(comment.get("timestamp")) and isinstance(comment.get("user"), str)
            comments[*key[:2], file["id"]].append(
                {k: comment[k] for k in ("id", "timestamp", "user")} if good else {"id": "", "timestamp": 0, "user": ""})
        if m.get("subtype") == "file_share" and isinstance(m.get("file"), dict) and text_of(m, "username"):
            shares.append((key, m, file))
    records = {tuple(r[c] for c in KEY): json.loads(r.record)
               for r in Q.sieved_records(spark, data_dir).filter("bucket = 'file_share'").collect()}
    assert records.keys() == {key for key, _, _ in shares}
    for key, m, file in shares:
        record, first = records[key], file.get("initial_comment")
        listed = list(comments[*key[:2], text_of(file, "id", M.MISSING_FILE_ID)])
        if isinstance(first, dict) and all(first.get(k) is None or isinstance(first[k], str) for k in ("id", "user")) and (
                first.get("timestamp") is None or whole(first["timestamp"])):
            listed.append({"id": first.get("id") or "", "timestamp": first.get("timestamp") or 0, "user": first.get("user") or ""})
        assert record["comments"] == listed
        assert set(record) == {"type", "subtype", "text", "file", "comments", "comment", "user", "bot_id", "ts", "mentions"}
        assert (record["user"], record["bot_id"], record["mentions"]) == (text_of(m, "user"), text_of(m, "bot_id"), mentions(m, blocked))
        thumbs = {t for t in ("thumb_360", "thumb_pdf", "thumb_video") if isinstance(file.get(t), str)}
        assert set(record["file"]) == FILE_TEXTS | {"timestamp", "created"} | thumbs
        assert all(record["file"][k] == file[k] for k in FILE_TEXTS | thumbs if isinstance(file.get(k), str))
        expected += [("comment_ref", *key, i, item) for i, item in enumerate(listed)]

    for key, page_no, pos, m in landed_messages(data_dir, "legacy_pages", ["workspace", "channel_id"]):
        attached = m.get("attachments") or []
        fields = ("fallback", "text", "pretext", "color")
        valid = (all(isinstance(m.get(k), str) for k in ("type", "subtype", "ts", "text", "bot_id"))
                 and isinstance(attached, list) and reactions(m) == [
                     {k: r.get(k) for k in ("name", "users")} for r in m.get("reactions") or []]
                 and all(isinstance(a, dict) and all(isinstance(a.get(k), str) for k in fields) and whole(a.get("id"))
                         and isinstance(a.get("mrkdwn_in"), list) for a in attached))
        if valid:
            expected += [("legacy_attachment", *key, page_no, pos, i, {k: a[k] for k in (*fields, "id", "mrkdwn_in")})
                         for i, a in enumerate(attached)]
            expected += [("legacy_reaction", *key, page_no, pos, i, r) for i, r in enumerate(reactions(m))]
    got = Q.export_nested_records_json(spark, data_dir)
    assert got.columns == ["kind", *KEY, "child_pos", "json"]
    assert_same_rows(spark_rows(got, got.columns, ["json"]),
                     [(*row[:-1], json_norm(json.dumps(row[-1]))) for row in expected], data_dir)


def test_written_records_are_typed(spark, odd_dir, scratch_dir):
    outputs.write_sieved_records(spark, odd_dir, scratch_dir)
    bots = spark.read.parquet(f"{scratch_dir}/records/bot")
    assert dict(bots.dtypes)["reactions"] == "array<struct<name:string,users:array<string>>>"
    counts = {r.bucket: r["count"] for r in Q.sieved_records(spark, odd_dir).groupBy("bucket").count().collect()}
    assert counts == {name: spark.read.parquet(f"{scratch_dir}/records/{name}").count() for name in counts}
    outputs.export_nested_records_json(spark, odd_dir, f"{scratch_dir}/json")
    kinds = spark.read.text(f"{scratch_dir}/json").groupBy("kind").count()
    assert_same_rows(spark_rows(kinds, ["kind", "count"]), spark_rows(
        Q.export_nested_records_json(spark, odd_dir).groupBy("kind").count(), ["kind", "count"]))


def micros(time: dt.datetime) -> int:
    return round(time.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def authored(rows) -> list[tuple]:
    """Key, author, micros and message of all messages with an author and a time."""
    found = []
    for key, m in rows:
        time = TIME.fullmatch(text_of(m, "ts", ""))
        if m.get("type") == "message" and isinstance(m.get("user"), str) and time:
            found.append((key, m["user"], int(time[1]) * 1_000_000 + int(time[2].ljust(6, "0")), m))
    return found


def test_mention_answers(spark, data_dir):
    blocked, wrote, expected = blocked_in(data_dir), defaultdict(list), []
    said = authored(history(data_dir))
    threads = authored(((*t, page_no, pos), m) for t, page_no, pos, m in landed_messages(
        data_dir, "reply_pages", ["workspace", "channel_id", "thread_ts"]) if text_of(m, "ts") != t[2])
    for key, user, at, m in said + threads:
        if text_of(m, "subtype") not in blocked:
            wrote[*key[:2], user].append(at)
    for key, author, at, m in said:
        expected += [(*key, person, author, at, min((t for t in wrote[*key[:2], person] if t > at), default=None))
                     for person in set(mentions(m, blocked)) - {author}]
    got = Q.mention_answers(spark, data_dir)
    assert got.columns == [*KEY, "mentioned", "author", "event_time", "answer_time"]
    times = got.withColumns({c: F.unix_micros(c) for c in ("event_time", "answer_time")})
    assert expected and any(r[-1] for r in expected)
    assert_same_rows(spark_rows(times, times.columns), expected, data_dir)


def test_membership_periods_of_landed_history(spark, data_dir):
    events, expected = defaultdict(list), []
    for (workspace, channel, page_no, pos), user, at, m in authored(history(data_dir)):
        if re.fullmatch("(channel|group)_(join|leave)", text_of(m, "subtype", "")):
            events[workspace, channel, user].append((at, -page_no, -pos, m["subtype"].endswith("join")))
    for key, changes in events.items():
        periods = []
        for at, _, _, joins in sorted(changes):
            if joins and (not periods or periods[-1][1] is not None):
                periods.append([at, None])
            elif not joins and not periods:
                periods.append([None, at])
            elif not joins and periods[-1][1] is None:
                periods[-1][1] = at
        expected += [(*key, n, *period) for n, period in enumerate(periods, 1)]
    got = Q.channel_membership_periods(spark, data_dir)
    assert got.columns == ["workspace", "channel_id", "user", "period", "joined_at", "left_at"]
    times = got.withColumns({c: F.unix_micros(c) for c in ("joined_at", "left_at")})
    assert_same_rows(spark_rows(times, times.columns), expected, data_dir)


def test_membership_periods_of_restless_people(spark):
    # Made-up events: (subtype, second, page_no, pos), newest page first as in a history.
    events = {"leaves first": [("channel_leave", 5, 0, 0), ("group_leave", 6, 0, 1), ("group_join", 7, 0, 2)],
              "joins twice": [("channel_join", 1, 1, 0), ("channel_join", 2, 1, 1), ("channel_leave", 3, 1, 2)],
              "same second": [("channel_leave", 4, 0, 3), ("channel_join", 4, 1, 3)],
              "other": [("Channel_join", 1, 0, 4)]}
    rows = [("w", "c", page_no, pos, json.dumps({"type": "message", "subtype": s, "user": user, "ts": f"{at}.000000"}))
            for user, changes in events.items() for s, at, page_no, pos in changes]
    messages = M.with_message_fields(spark.createDataFrame(
        rows, "workspace string, channel_id string, page_no int, pos int, msg string").withColumn("msg", F.parse_json("msg")))
    got = timeline.channel_membership_periods(messages).select(
        "user", "period", F.unix_seconds("joined_at"), F.unix_seconds("left_at")).collect()
    assert {tuple(r) for r in got} == {("leaves first", 1, None, 5), ("leaves first", 2, 7, None), ("joins twice", 1, 1, 3),
                                       ("same second", 1, 4, 4)}
