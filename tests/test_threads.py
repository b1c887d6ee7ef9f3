"""Thread replies and transcripts against plain Python over the landed JSON."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatframes.operators import messages as M
from chatframes.operators.transcripts import channel_transcripts
from chatframes.plans import queries as Q

from tests.compare import assert_same_rows, spark_rows

MENTION = re.compile(r"<@([A-Za-z0-9_]+)(?:\|[A-Za-z0-9_]+)*>")


def landed_messages(data_dir: str, table: str, target: list[str]):
    """(target values, page_no, pos, message) of every accepted page."""
    first: dict = {}
    for row in pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist():
        key = (*(row[c] for c in target), row["page_no"])
        if row["status"] == 200 and (key not in first or (row["fetched_at"], row["page_id"]) < (
                first[key]["fetched_at"], first[key]["page_id"])):
            first[key] = row
    cursors: dict = {}
    for key in sorted(first):
        cursors.setdefault((*key[:-1], first[key]["cursor"]), key[-1])
    for key, row in first.items():
        if row["cursor"] and cursors[*key[:-1], row["cursor"]] < key[-1]:
            continue
        try:
            page = json.loads(row["body"])
        except (TypeError, ValueError):
            continue
        items = page.get("messages") if isinstance(page, dict) else None
        for pos, item in enumerate(items if isinstance(items, list) else []):
            if isinstance(item, dict):
                yield key[:-1], key[-1], pos, item


def text_of(item: dict, key: str, default=None):
    return item[key] if isinstance(item.get(key), str) else default


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_thread_replies_and_gaps(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    blocked = {b.strip() for b in pq.read_table(f"{data_dir}/blocked_subtypes.parquet")["subtype"].to_pylist()}
    expected, landed = [], {}
    for thread, page_no, pos, m in landed_messages(data_dir, "reply_pages", ["workspace", "channel_id", "thread_ts"]):
        ts = text_of(m, "ts")
        if ts == thread[2]:
            continue
        mined = text_of(m, "text", "") if text_of(m, "subtype") not in blocked else ""
        expected.append((*thread, page_no, pos, text_of(m, "text", "empty-text"), ts or "empty-timestamp", text_of(m, "user"),
                         tuple(MENTION.findall(mined))))
        landed.setdefault(thread, set()).add(ts)
    replies = Q.thread_reply_messages(spark, data_dir)
    assert expected and replies.columns == [
        "workspace", "channel_id", "thread_ts", "page_no", "pos", "type", "subtype", "text", "ts", "user", "bot_id", "event_time", "mentions"]
    assert_same_rows(spark_rows(replies, ["workspace", "channel_id", "thread_ts", "page_no", "pos", "text", "ts", "user", "mentions"]),
                     expected, folder)

    listed: dict = {}
    for target, _, _, m in landed_messages(data_dir, "history_pages", ["workspace", "channel_id"]):
        if m.get("type") == "message" and text_of(m, "ts") is not None and isinstance(m.get("replies"), list) and m["replies"]:
            listed.setdefault((*target, m["ts"]), set()).update(
                text_of(r, "ts") for r in m["replies"] if isinstance(r, dict) and text_of(r, "ts"))
    rows = pq.read_table(f"{data_dir}/reply_pages.parquet", columns=["workspace", "channel_id", "thread_ts"]).to_pylist()
    asked = {tuple(r.values()) for r in rows}
    gaps = []
    for thread, times in listed.items():
        came = landed.get(thread, set()) - {None}
        gaps.append((*thread, len(times), len(came), len(times - came), len(came - times), thread in asked))
    got = Q.thread_reply_gaps(spark, data_dir)
    assert got.columns == ["workspace", "channel_id", "thread_ts", "listed", "landed", "missing", "unlisted", "fetched"]
    assert_same_rows(spark_rows(got, got.columns), gaps, f"gaps {folder}")


def test_transcripts(spark, odd_dir):
    names = {(u.workspace, u.id): u.display_name or u.real_name or u.name for u in Q.user_directory_upsert(spark, odd_dir).collect()}
    times = {(r.workspace, r.channel_id, r.page_no, r.pos): r.event_time for r in Q.message_fields(spark, odd_dir).collect()}
    channels: dict = {}
    for (workspace, channel), page_no, pos, m in landed_messages(odd_dir, "history_pages", ["workspace", "channel_id"]):
        if m.get("type") != "message":
            continue
        def name(i): return names.get((workspace, i), i)
        author = name(m["user"]) if text_of(m, "user") is not None else text_of(m, "username") or text_of(m, "bot_id", "")
        line = MENTION.sub(lambda x: "@" + name(x[1]), text_of(m, "text", ""))
        time = times[workspace, channel, page_no, pos]
        channels.setdefault((workspace, channel), []).append(
            ((time is None, time and time.timestamp(), -page_no, -pos), page_no, pos, author, line))
    expected = [(*channel, page_no, pos, n, author, line) for channel, lines in channels.items()
                for n, (_, page_no, pos, author, line) in enumerate(sorted(lines), 1)]
    got = Q.channel_transcripts(spark, odd_dir)
    assert_same_rows(spark_rows(got, ["workspace", "channel_id", "page_no", "pos", "line_no", "author", "line"]), expected, "lines")


def test_inserted_names_are_not_searched(spark):
    # Messages and names made up for the test; one name looks like a mention.
    users = spark.createDataFrame([("w", "U1", "<@U2>", "", "one"), ("w", "U2", "", "Two $1 \\", "two"), ("x", "U3", "Other", "", "")],
                                  "workspace string, id string, display_name string, real_name string, name string")
    texts = ["<@U1><@U2|label> and <@U3>!", "<@U1", "", "a <@U2>"]
    rows = spark.createDataFrame([("w", "C", 0, k, t) for k, t in enumerate(texts)],
                                 "workspace string, channel_id string, page_no int, pos int, t string")
    doc = F.to_variant_object(F.struct(F.lit("message").alias("type"), F.col("t").alias("text"), F.lit("U2").alias("user")))
    lines = channel_transcripts(M.with_message_fields(rows.withColumn("msg", doc)), users).collect()
    assert {r.pos: r.line for r in lines} == {0: "@<@U2>@Two $1 \\ and @U3!", 1: "<@U1", 2: "", 3: "a @Two $1 \\"}
    assert {r.author for r in lines} == {"Two $1 \\"} and {r.pos: r.line_no for r in lines} == {3: 1, 2: 2, 1: 3, 0: 4}


def test_group_mentions(spark, odd_dir):
    pattern = re.compile(r"<!subteam\^([A-Za-z0-9]+)(?:\|[^>]*)?>")
    blocked = {b.strip() for b in pq.read_table(f"{odd_dir}/blocked_subtypes.parquet")["subtype"].to_pylist()}
    expected = []
    for source, table, target in (("history", "history_pages", ["workspace", "channel_id"]),
                                  ("reply", "reply_pages", ["workspace", "channel_id", "thread_ts"])):
        for key, page_no, pos, m in landed_messages(odd_dir, table, target):
            thread = (*key, "")[2]
            if text_of(m, "subtype") not in blocked and (source == "history" or text_of(m, "ts") != thread):
                expected += [(source, *key[:2], thread, page_no, pos, n, group)
                             for n, group in enumerate(pattern.findall(text_of(m, "text", "")))]
    got = Q.group_mention_members(spark, odd_dir)
    assert expected
    assert_same_rows(spark_rows(got, got.columns[:8]), expected, "group mentions")
    groups = {}
    for row in sorted(pq.read_table(f"{odd_dir}/group_pages.parquet").to_pylist(), key=lambda r: r["fetched_at"], reverse=True):
        if row["status"] == 200 and row["body"] and row["body"].endswith("}"):
            for g in json.loads(row["body"]).get("usergroups", []):
                groups[row["workspace"], g["id"]] = (g.get("handle"), sorted({u for u in g.get("users") or [] if isinstance(u, str)}))
    rows = got.collect()
    assert {r.known for r in rows} == {True, False}
    for r in rows:
        assert (r.handle, r.members) == groups.get((r.workspace, r.group_id), (None, []))


def test_bots_are_named_by_their_profile(spark, sf001):
    rows = Q.bot_directory_join(spark, sf001).collect()
    assert len(rows) == Q.bot_messages(spark, sf001).count() and any(r.known for r in rows)
    bots = {}
    for row in pq.read_table(f"{sf001}/user_pages.parquet").to_pylist():
        if row["status"] == 200 and row["body"] and row["body"].endswith("}"):
            for u in json.loads(row["body"]).get("members", []):
                if u.get("is_bot") is True and isinstance(u.get("profile"), dict) and u["profile"].get("bot_id"):
                    bots.setdefault((row["workspace"], u["profile"]["bot_id"]), set()).add((u["id"], u["name"]))
    for r in rows:
        assert r.known == (r.bot_user_id is not None)
        if r.known:
            assert (r.bot_user_id, r.bot_name) in bots[r.workspace, r.bot_id]
        else:
            assert (r.workspace, r.bot_id) not in bots
