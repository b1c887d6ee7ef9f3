"""The main sieve case: eleven messages on one page, and input invariants.

All messages are made up for the test.
"""

from __future__ import annotations

from collections import Counter

from chatframes.operators import mentions as MN
from chatframes.operators import sieve as S
from chatframes.plans import queries as Q

from tests.compare import assert_same_rows, spark_rows
from tests.test_message_rules import messages_of

BLOCKED = MN.DEFAULT_BLOCKED
FILE = {"id": "F0TEST", "name": "notes.txt", "title": "notes", "filetype": "text",
        "pretty_type": "Plain Text", "mimetype": "text/plain", "mode": "hosted",
        "external_type": "", "is_external": False, "url_private": "https://files.invalid/n",
        "permalink": "https://chat.invalid/n", "created": 1500000000, "timestamp": 1500000000}


def comment(i, reactions=None):
    c = {"id": f"Fc{i}", "timestamp": 1500000100 + i, "created": 1500000100 + i,
         "user": "U00B", "comment": f"remark {i}"}
    if reactions:
        c["reactions"] = reactions
    return {"type": "message", "subtype": "file_comment", "ts": f"150000010{i}.000200",
            "text": "commented", "file": dict(FILE), "comment": c}


ELEVEN = [
    {"type": "message", "user": "U00A", "text": "ping <@U00B>", "ts": "1500000001.000100",
     "attachments": [{"fallback": "x", "text": "x", "id": 1}]},
    {"type": "message", "subtype": "bot_message", "bot_id": "B00A", "username": "robot",
     "text": "build ok", "ts": "1500000002.000100"},
    {"type": "message", "bot_id": "B00B", "text": "digest", "ts": "1500000003.000100",
     "attachments": [{"fallback": "d", "id": 1}]},
    comment(1),
    comment(2, reactions=[{"name": "tada", "users": ["U00A"], "count": 1}]),
    comment(3), comment(4), comment(5),
    {"type": "message", "subtype": "file_share", "user": "U00B", "username": "bea", "bot_id": None,
     "text": "shared a file", "ts": "1500000009.000100", "file": dict(FILE), "upload": True},
    {"type": "message", "user": "U00C", "text": "see attached", "ts": "1500000010.000100",
     "attachments": [{"fallback": "y", "id": 1}],
     "reactions": [{"name": "eyes", "users": ["U00A", "U00B"], "count": 2}]},
    {"type": "message", "subtype": "bot_message", "bot_id": "B00A", "text": "deploy ok",
     "ts": "1500000002.000100", "attachments": [{"fallback": "z", "id": 1}]},
]


def test_main_sieve_case(spark):
    msgs = messages_of(spark, ELEVEN)
    buckets = S.sieve(msgs, BLOCKED)
    counts = Counter(r.bucket for r in buckets["long"].collect())
    assert counts == {"bot": 2, "user_attachment": 2, "file_share": 1, "file_comment": 5, "other": 3}
    share = buckets["file_share"].first()
    assert share.comment_count == 5 and share.comment == "" and list(share.mentions) == []
    assert [c.id for c in share.comments] == ["Fc1", "Fc2", "Fc3", "Fc4", "Fc5"]
    bots = {r.pos: r for r in buckets["bot"].collect()}
    assert bots[1].attachment_count is None and bots[10].attachment_count == 1
    notable = {r.pos: r.comment for r in buckets["file_comment"].collect()}
    assert notable == {3: None, 4: "remark 2", 5: None, 6: None, 7: None}
    ua = {r.pos: list(r.mentions) for r in buckets["user_attachment"].collect()}
    assert ua == {0: ["U00B"], 9: []}


def test_repartitioning_the_input_changes_nothing(spark, odd_dir):
    """Jobs depend only on the rows, not on how they are split into partitions."""
    blocked = Q.blocked(spark, odd_dir)
    pages = Q.pages(spark, odd_dir, "history_pages")
    shuffled = pages.repartition(7).sortWithinPartitions("body")
    from chatframes.operators import messages as M
    for job in (lambda m: S.file_share_messages(m, blocked), lambda m: S.sieve_long(m, blocked),
                lambda m: MN.all_mentions(m, blocked)):
        a = job(M.history_messages(pages))
        b = job(M.history_messages(shuffled))
        assert_same_rows(spark_rows(b, a.columns), spark_rows(a, a.columns), "repartitioned")


def test_channel_scope_is_independent_of_page_size(spark):
    """Cutting the same channel history into pages of 2, 4 or 11 messages
    changes only the message keys; share comment lists stay the same."""
    from tests.test_message_rules import page_rows
    from chatframes.operators import messages as M

    def paged(size):
        chunks = [ELEVEN[i:i + size] for i in range(0, len(ELEVEN), size)]
        bodies = [{"ok": True, "messages": c, "response_metadata": {"next_cursor": ""}} for c in chunks]
        msgs = M.history_messages(page_rows(spark, bodies))
        shares = S.file_share_messages(msgs, BLOCKED, "channel").collect()
        long = S.sieve_long(msgs, BLOCKED).collect()
        return ({(r.ts, tuple(c.id for c in r.comments)) for r in shares},
                Counter((r.bucket, r.ts, r.user, r.mention_count) for r in long))

    expected = paged(11)
    assert paged(2) == expected and paged(4) == expected
    # Page scope does depend on page size: with pages of 2, the share sees
    # no comments of its own page.
    from tests.test_message_rules import page_rows as rows_of
    chunks = [ELEVEN[i:i + 2] for i in range(0, len(ELEVEN), 2)]
    bodies = [{"ok": True, "messages": c, "response_metadata": {"next_cursor": ""}} for c in chunks]
    msgs = M.history_messages(rows_of(spark, bodies))
    share = S.file_share_messages(msgs, BLOCKED, "page").first()
    assert share.comment_count == 0


def test_long_form_is_made_of_the_stored_buckets(spark, scratch_dir):
    # Besides the eleven messages: one comes twice, one is empty, one has no user and names someone.
    more = [ELEVEN[1], {}, {"type": "message", "text": "thanks <@U00A> <@U00A>"}]
    msgs = messages_of(spark, ELEVEN + more)

    def store(name, table):
        table.write.parquet(f"{scratch_dir}/{name}")
        return spark.read.parquet(f"{scratch_dir}/{name}")

    stored = S.sieve(msgs, BLOCKED, "page", store=store)
    direct = S.sieve_long(msgs, BLOCKED)
    assert_same_rows(spark_rows(stored["long"], direct.columns), spark_rows(direct, direct.columns), "long form")
    buckets = {name: table for name, table in stored.items() if name != "long"}
    read = S.sieve_long(msgs, BLOCKED, (), buckets).inputFiles()
    assert sorted(read) == sorted(f for table in buckets.values() for f in table.inputFiles())
