"""Reading and routing rules on small hand-built pages.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chatframes.operators import mentions as MN
from chatframes.operators import messages as M
from chatframes.operators import pages as P
from chatframes.operators import sieve as S
from chatframes.sources.landed import to_unified

BLOCKED = MN.DEFAULT_BLOCKED


def page_rows(spark, bodies, channel="C1", workspace="w"):
    """History page rows: one page per body, each its own request."""
    t0 = dt.datetime(2019, 1, 7)
    rows = [(i + 1, workspace, channel, i, "" if i == 0 else f"c{i}", 200,
             t0 + dt.timedelta(seconds=i), b if isinstance(b, str) or b is None else json.dumps(b))
            for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "page_id bigint, workspace string, channel_id string, page_no int, "
                                     "cursor string, status int, fetched_at timestamp, body string")
    return to_unified(df, "history_pages")


def messages_of(spark, *pages_of_messages):
    bodies = [{"ok": True, "messages": msgs, "response_metadata": {"next_cursor": ""}}
              for msgs in pages_of_messages]
    return M.history_messages(page_rows(spark, bodies))


def one(df, **where):
    rows = [r for r in df.collect() if all(r[k] == v for k, v in where.items())]
    assert len(rows) == 1, rows
    return rows[0]


def test_fields_never_coerce(spark):
    msgs = messages_of(spark, [
        {"type": "message", "text": 5, "ts": 1545477725.5, "user": 7, "subtype": None},
        {"type": "Message", "text": " padded\n", "ts": "not-a-ts", "bot_id": ""},
        {"type": 1, "ts": "1545477725.844569", "username": ""},
        "not an object",
        {"ts": "1545477725.1234567"},
    ])
    f = M.message_fields(msgs).orderBy("pos").collect()
    assert [r.pos for r in f] == [0, 1, 2, 4]
    assert (f[0].type, f[0].text, f[0].ts, f[0].user, f[0].subtype) == \
        ("message", "empty-text", "empty-timestamp", None, "empty-message-subtype")
    assert (f[1].type, f[1].text, f[1].bot_id, f[1].event_time) == ("Message", " padded\n", "", None)
    assert f[2].type == "empty-message-type"
    assert f[2].event_time == dt.datetime(2018, 12, 22, 11, 22, 5, 844569)
    assert f[3].event_time is None


def test_bot_id_and_attachment_rules(spark):
    base = {"type": "message", "attachments": [{"a": 1}]}
    msgs = messages_of(spark, [
        dict(base, bot_id=""), dict(base, bot_id=None), dict(base, bot_id=7),
        {"type": "message", "attachments": []}, dict(base, subtype="me_message"),
        {"type": "message", "subtype": "bot_message"},
    ])
    ua = sorted(r.pos for r in S.user_attachment_messages(msgs, BLOCKED).collect())
    assert ua == [1, 2, 3]
    bot = one(S.bot_messages(msgs, BLOCKED), pos=5)
    assert bot.attachment_count is None and bot.reaction_count == 0


def test_mention_grammar_and_gates(spark):
    text = "<@U1> <@U2|a|b> <@bob> <@U3|a.b> <@U4|é> <@U5|> <#C1> <!here> <@U1>"
    msgs = messages_of(spark, [
        {"type": "message", "text": text},
        {"type": "message", "subtype": "channel_join", "text": "<@U9> joined"},
        {"type": "message", "subtype": "file_comment", "text": "<@U8>",
         "comment": {"comment": "hi <@U7>", "user": "U1"}, "file": {"id": "F1"}},
        {"type": "message", "subtype": "file_share", "text": "<@U6>", "username": "u",
         "file": {"id": "F1", "initial_comment": {"comment": "see <@U5>", "id": "Fc1",
                                                  "timestamp": 10, "user": "U2"}}},
        {"type": "message", "subtype": None, "text": "<@U3>",
         "file": {"initial_comment": {"comment": "<@U4>"}}, "comment": {"comment": "<@U2>"}},
    ])
    m = {r.pos: list(r.mentions) for r in MN.all_mentions(msgs, BLOCKED).collect()}
    assert m[0] == ["U1", "U2", "bob", "U1"]
    assert m[1] == []
    assert m[2] == ["U7"]
    assert m[3] == ["U5"]
    assert m[4] == ["U3", "U4", "U2"]
    other = one(S.other_messages(msgs, BLOCKED), pos=1)
    assert "mentions" not in json.loads(other.msg)
    assert json.loads(one(S.other_messages(msgs, BLOCKED), pos=0).msg)["mentions"] == m[0]


def test_blocked_set_is_exact_and_case_sensitive(spark):
    msgs = messages_of(spark, [
        {"type": "message", "subtype": "Bot_Add", "text": "<@U1>"},
        {"type": "message", "subtype": " channel_join ", "text": "<@U2>"},
    ])
    got = {r.pos: r.eligible for r in MN.mention_eligible(msgs, ["bot_add", "channel_join"]).collect()}
    assert got == {0: True, 1: True}
    assert MN.eligible([]) is not None


def test_share_comments_scopes_and_missing_ids(spark):
    share = {"type": "message", "subtype": "file_share", "username": "u", "file": {"id": "F1"}}
    nameless = {"type": "message", "subtype": "file_share", "username": "", "file": {"id": "F1"}}
    no_id_share = {"type": "message", "subtype": "file_share", "username": "u", "file": {}}

    def comment(cid, **extra):
        c = {"type": "message", "subtype": "file_comment", "file": {"id": "F1"},
             "comment": {"id": cid, "timestamp": 5, "user": "U1"}}
        c.update(extra)
        return c

    msgs = messages_of(
        spark,
        [share, comment("a"), nameless, no_id_share,
         {"type": "message", "subtype": "file_comment", "file": {}, "comment": {"id": "z"}}],
        [comment("b"), comment("c", comment={"id": "c", "user": "U1"})],
    )
    chan = one(S.share_comments(msgs, "channel"), pos=0)
    page = one(S.share_comments(msgs, "page"), pos=0)
    assert [c.id for c in chan.comments] == ["a", "b", ""]
    assert [c.id for c in page.comments] == ["a"]
    assert one(S.share_comments(msgs), pos=3).comments == []
    long = {(r.pos, r.page_no, r.bucket) for r in S.sieve_long(msgs, BLOCKED).collect()}
    assert (2, 0, "file_share") not in long
    assert not any(p == 2 and pg == 0 for p, pg, _ in long)


def test_file_share_initial_comment_is_last(spark):
    share = {"type": "message", "subtype": "file_share", "username": "u",
             "file": {"id": "F1", "initial_comment": {"id": "ic", "timestamp": 3, "user": "U2",
                                                       "comment": "no mention"}}}
    msgs = messages_of(spark, [share, {"type": "message", "subtype": "file_comment",
                                       "file": {"id": "F1"},
                                       "comment": {"id": "a", "timestamp": 1, "user": "U1"}}])
    row = one(S.file_share_messages(msgs, BLOCKED), pos=0)
    assert [c.id for c in row.comments] == ["a", "ic"]
    assert row.comment == "" and row.comment_count == 2


def test_initial_comment_with_string_timestamp_gives_no_row(spark):
    msgs = messages_of(spark, [
        {"type": "message", "file": {"initial_comment": {"timestamp": "10"}}},
        {"type": "message", "file": {"initial_comment": {"timestamp": None, "id": None}}},
    ])
    rows = M.initial_comments(msgs).collect()
    assert [(r.pos, r.comment_id, r.timestamp, r.user) for r in rows] == [(1, "", 0, "")]


def test_children_bad_elements_become_stand_ins(spark):
    msgs = messages_of(spark, [{"type": "message",
                                "reactions": [{"name": "x", "users": ["U1"], "count": 9},
                                              {"name": "y"}, 3],
                                "replies": [{"ts": "1.0", "user": "U1"}, {"ts": "2.0"}],
                                "attachments": []}])
    assert [(r.name, list(r.users)) for r in M.message_reactions(msgs).orderBy("reaction_pos").collect()] \
        == [("x", ["U1"]), ("", []), ("", [])]
    assert [(r.ts, r.user) for r in M.message_replies(msgs).orderBy("reply_pos").collect()] \
        == [("1.0", "U1"), ("", "")]
    assert M.message_attachments(msgs).count() == 0


def test_truncated_and_non_object_bodies(spark):
    pages = page_rows(spark, ['{"ok":true,"messages":[{"type":"mess', "[1,2]", None,
                              {"ok": True, "messages": [{"type": "message"}]}])
    env = {r.page_no: (r.parsed, r.is_terminal) for r in P.page_envelopes(pages).collect()}
    assert env == {0: (False, True), 1: (False, True), 2: (False, True), 3: (True, True)}
    assert M.history_messages(pages).count() == 1


def test_inject_key_replaces_and_keeps_others(spark):
    msgs = messages_of(spark, [{"type": "message", "page_fetched_at": "old", "n": 1.5}])
    out = M.inject_json_key(msgs, "msg", "page_fetched_at", F.lit("new"))
    doc = json.loads(out.select(F.to_json("msg").alias("j")).first().j)
    assert doc == {"type": "message", "page_fetched_at": "new", "n": 1.5}


@pytest.mark.parametrize("mode,expected", [("drop_record", 1), ("flag", 2), ("drop_page", 0)])
def test_on_error_modes(spark, mode, expected):
    from chatframes.operators import directory as D
    good = {"id": "U1", "team_id": "T", "name": "a", "deleted": False, "is_bot": False}
    bad = {"id": "U2", "team_id": "T", "name": "b", "deleted": False}
    body = json.dumps({"ok": True, "members": [good, bad], "cache_ts": 1})
    rows = [(1, "w", 0, "", 200, dt.datetime(2019, 1, 7), body)]
    df = spark.createDataFrame(rows, "page_id bigint, workspace string, page_no int, cursor string, "
                                     "status int, fetched_at timestamp, body string")
    users = D.user_directory_load(to_unified(df, "user_pages"), on_error=mode)
    assert users.count() == expected
    if mode == "flag":
        assert {r.id: r.error for r in users.collect()} == {"U1": None, "U2": "is_bot"}


def test_require_cursor_drops_pages_without_one(spark):
    bodies = [{"ok": True, "messages": [{"type": "message"}]},
              {"ok": True, "messages": [{"type": "message"}], "response_metadata": {"next_cursor": ""}}]
    pages = page_rows(spark, bodies)
    assert M.history_messages(pages).count() == 2
    kept = M.history_messages(pages, require_cursor=True).collect()
    assert [r.page_no for r in kept] == [1]
