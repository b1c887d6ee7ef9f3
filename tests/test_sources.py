"""Readers for raw landed files and page-batch combination."""

from __future__ import annotations

import datetime as dt
import json
import os


from chatframes.operators import export as X
from chatframes.operators import messages as M
from chatframes.operators import pages as P
from chatframes.sources.landed import read_body_files, to_unified


def test_read_body_files_discovers_partitions(spark, scratch_dir):
    # Made-up responses written as one file each.
    bodies = {("w1", "C1", 0): {"ok": True, "messages": [{"type": "message", "text": "hi"}]},
              ("w1", "C1", 1): {"ok": True, "messages": [{"type": "message"}, {"type": "message"}]}}
    for (ws, ch, n), doc in bodies.items():
        folder = os.path.join(scratch_dir, f"workspace={ws}", f"channel_id={ch}", f"page_no={n}")
        os.makedirs(folder)
        with open(os.path.join(folder, "resp.json"), "w") as fh:
            json.dump(doc, fh, indent=2)
    with open(os.path.join(scratch_dir, "workspace=w1", "channel_id=C1", "page_no=1", "cut.json"), "w") as fh:
        fh.write('{"ok": true, "messa')
    pages = read_body_files(spark, scratch_dir, "history_pages")
    assert pages.count() == 3
    msgs = M.explode_messages(pages)
    assert sorted((r.page_no, r.pos) for r in msgs.collect()) == [(0, 0), (1, 0), (1, 1)]


def test_combine_pages_cuts_at_first_terminal_page(spark):
    def row(pid, n, status, next_cursor):
        body = None if status != 200 else json.dumps(
            {"ok": True, "messages": [], "response_metadata": {"next_cursor": next_cursor}})
        return (pid, "w", "C", n, f"c{n}", status, dt.datetime(2019, 1, 7, 0, 0, pid), body)

    schema = ("page_id bigint, workspace string, channel_id string, page_no int, cursor string, "
              "status int, fetched_at timestamp, body string")
    first = to_unified(spark.createDataFrame([row(1, 0, 200, "c1"), row(2, 1, 429, None)], schema),
                       "history_pages")
    second = to_unified(spark.createDataFrame([row(3, 1, 200, ""), row(4, 2, 200, "c3"),
                                               row(3, 1, 200, "")], schema), "history_pages")
    got = sorted((r.page_id, r.page_no) for r in P.combine_pages(first, second).collect())
    assert got == [(1, 0), (2, 1), (3, 1), (3, 1)]


def test_to_json_lines_writes_nulls_and_nesting(spark):
    df = spark.createDataFrame([("w", "C1", None, ["U1", "U2"])],
                               "workspace string, id string, topic string, members array<string>")
    row = X.to_json_lines(df, ["workspace"]).first()
    assert json.loads(row.json) == {"id": "C1", "topic": None, "members": ["U1", "U2"]}
    assert "topic" not in json.loads(X.to_json_lines(df, ["workspace"], write_nulls=False).first().json)
