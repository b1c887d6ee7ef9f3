"""Stores hold the same whatever the order and number of runs that merged their pages."""

from __future__ import annotations

import datetime as dt
import json
import os
from itertools import permutations

import pytest

from chatframes.operators import store
from chatframes.plans import outputs as O
from chatframes.plans import queries as Q

from tests.compare import assert_same_rows, spark_rows

SCHEMA = ("page_id long, workspace string, channel_id string, page_no int, cursor string, status int, "
          "fetched_at timestamp, body string")


def page(page_id: int, page_no: int, cursor: str, hour: int, payload: dict, channel: str = "C1") -> tuple:
    body = json.dumps({"ok": True, **payload, "response_metadata": {"next_cursor": ""}})
    return page_id, "w", channel, page_no, cursor, 200, dt.datetime(2019, 1, 7, hour, tzinfo=dt.timezone.utc), body


def message(ts: str, text: str) -> dict:
    return {"type": "message", "ts": ts, "user": "U1", "text": text}


def land(spark, folder: str, table: str, rows: list[tuple]) -> str:
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


# An original page, its re-fetch with other messages, and a page that repeats the first one's cursor.
HISTORY = [
    page(1, 1, "c1", 1, {"messages": [message("1.0", "first"), message("2.0", "kept")]}),
    page(2, 1, "c2", 5, {"messages": [message("1.0", "fetched again"), message("3.0", "only later")]}),
    page(3, 2, "c1", 2, {"messages": [message("9.0", "looped")]}),
    page(4, 0, "", 3, {"messages": []}, "C2")]


def test_messages_don_t_depend_on_the_runs(spark, scratch_dir):
    want = Q.message_store_upsert(spark, land(spark, f"{scratch_dir}/all", "history_pages", HISTORY))
    expected = spark_rows(want, want.columns, {"msg"})
    assert len(expected) == 2
    for n, order in enumerate(list(permutations(HISTORY[:3]))[::2]):
        path = f"{scratch_dir}/store{n}"
        for k, row in enumerate(order):
            got = O.merge_message_store(spark, land(spark, f"{scratch_dir}/part{n}-{k}", "history_pages", [row]), path)
        assert_same_rows(spark_rows(got, want.columns, {"msg"}), expected, str([row[0] for row in order]))


def member(name: str) -> dict:
    return {"members": [{"id": "U1", "team_id": "T", "name": name, "deleted": False, "is_bot": False, "profile": {}}], "cache_ts": 1}


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_users_don_t_depend_on_the_runs(spark, scratch_dir, order):
    rows = [page(1, 0, "", 1, member("original")), page(2, 0, "", 5, member("again"))]
    for k in order:
        got = O.merge_user_dimension(spark, land(spark, f"{scratch_dir}/{k}", "user_pages", [rows[k]]), f"{scratch_dir}/users")
    assert [r["name"] for r in got.collect()] == ["original"]


def test_only_changed_buckets_are_written(spark, scratch_dir):
    path = f"{scratch_dir}/store"
    O.merge_message_store(spark, land(spark, f"{scratch_dir}/a", "history_pages", HISTORY), path)
    first = store._manifest(spark, path)
    O.merge_message_store(spark, f"{scratch_dir}/a", path)
    assert store._manifest(spark, path) == first  # nothing new, nothing written
    O.merge_message_store(spark, land(spark, f"{scratch_dir}/b", "history_pages", [
        page(5, 1, "d", 4, {"messages": [message("7.0", "new")]}, "C2")]), path)
    version, runs = store._manifest(spark, path)
    assert version == 2 and sum(runs[b] != first[1][b] for b in first[1]) == 1 and len(runs) == 2


def test_a_run_that_breaks_off_leaves_the_store_readable(spark, scratch_dir):
    path = f"{scratch_dir}/store"
    before = O.merge_message_store(spark, land(spark, f"{scratch_dir}/a", "history_pages", HISTORY[:1]), path)
    # Pages without a manifest, as a run leaves them that ends before it publishes.
    spark.read.parquet(f"{path}/pages").drop("run").selectExpr("*", "'lost' as run").write.mode("append").partitionBy(
        "run", "bucket").parquet(f"{path}/pages")
    after = O.merge_message_store(spark, f"{scratch_dir}/a", path)
    assert_same_rows(spark_rows(after, after.columns), spark_rows(before, before.columns), "after a lost run")
