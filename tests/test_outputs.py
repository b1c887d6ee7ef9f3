"""Writers: written tables read back to the rows the jobs return."""

from __future__ import annotations

import json
import os
import shutil

import pyarrow.parquet as pq

from chatframes.operators import sieve as S
from chatframes.plans import outputs as O
from chatframes.plans import queries as Q

from tests.compare import assert_same_rows, spark_rows


def test_conversation_sieve_writes_buckets(spark, sf0001, scratch_dir):
    O.write_conversation_sieve(spark, sf0001, scratch_dir)
    for name in S.BUCKETS:
        got = spark.read.parquet(f"{scratch_dir}/buckets/{name}")
        assert got.count() > 0
    long = spark.read.parquet(f"{scratch_dir}/long_form")
    want = Q.conversation_sieve(spark, sf0001)
    assert_same_rows(spark_rows(long, want.columns), spark_rows(want, want.columns), "long form")
    stored = O.read_history_messages(spark, f"{scratch_dir}/history_messages")
    assert stored.count() == Q.history_messages(spark, sf0001).count()
    assert spark.read.parquet(f"{scratch_dir}/accepted_pages").count() == \
        Q.accepted_pages(spark, sf0001).count()


def test_exports_are_json_lines(spark, sf0001, scratch_dir):
    O.export_files_json(spark, sf0001, f"{scratch_dir}/files")
    lines = [json.loads(x.value) for x in spark.read.text(f"{scratch_dir}/files").collect()]
    assert len(lines) == Q.file_share_messages(spark, sf0001).count()
    assert all({"id", "filetype", "timestamp", "created"} <= set(doc) for doc in lines)
    O.export_users_json(spark, sf0001, f"{scratch_dir}/users", envelopes=True)
    pages = [json.loads(x.value) for x in spark.read.text(f"{scratch_dir}/users").collect()]
    assert sum(len(p["members"]) for p in pages) == Q.user_directory_load(spark, sf0001).count()
    assert all(p["ok"] is True for p in pages)


def test_message_store_merge_is_idempotent_and_order_free(spark, odd_dir, scratch_dir):
    """Merging the landing in two parts, in either order, or twice, gives the
    same store as computing it in one pass."""
    want = Q.message_store_upsert(spark, odd_dir)
    cols = want.columns
    table = pq.read_table(os.path.join(odd_dir, "history_pages.parquet")).to_pandas()
    halves = [table.iloc[::2], table.iloc[1::2]]
    for order in ([0, 1], [1, 0]):
        path = os.path.join(scratch_dir, f"store-{order[0]}")
        for i in order + order:
            part_dir = os.path.join(scratch_dir, f"part-{i}")
            os.makedirs(part_dir, exist_ok=True)
            halves[i].to_parquet(os.path.join(part_dir, "history_pages.parquet"), index=False)
            shutil.copyfile(os.path.join(odd_dir, "blocked_subtypes.parquet"),
                            os.path.join(part_dir, "blocked_subtypes.parquet"))
            got = O.merge_message_store(spark, part_dir, path)
        assert_same_rows(spark_rows(got, cols), spark_rows(want, cols), f"store {order}")


def test_user_dimension_merge_twice_changes_nothing(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "users")
    first = O.merge_user_dimension(spark, sf001, path)
    cols = [c for c in first.columns]
    rows1 = spark_rows(first, cols)
    second = O.merge_user_dimension(spark, sf001, path)
    assert_same_rows(spark_rows(second, cols), rows1, "user dimension rerun")
    want = Q.user_directory_upsert(spark, sf001)
    assert_same_rows(spark_rows(second, want.columns), spark_rows(want, want.columns), "dimension")


def test_exported_channels_decode_to_the_same_records(spark, odd_dir, scratch_dir):
    from pyspark.sql import functions as F
    O.export_channels_json(spark, odd_dir, f"{scratch_dir}/envelopes", envelopes=True)
    want = Q.channel_directory_load(spark, odd_dir)
    bodies = spark.read.text(f"{scratch_dir}/envelopes").collect()
    assert all(set(json.loads(b.value)) == {"ok", "channels", "response_metadata"} for b in bodies)
    landed = spark.createDataFrame([(k, b.value) for k, b in enumerate(bodies)], "page_id long, body string").select(
        "page_id", F.lit("w").alias("workspace"), F.col("page_id").cast("int").alias("page_no"), F.lit("").alias("cursor"),
        F.lit(200).alias("status"), F.current_timestamp().alias("fetched_at"), "body")
    landed.write.parquet(f"{scratch_dir}/again/channel_pages.parquet")
    again = Q.channel_directory_load(spark, f"{scratch_dir}/again")
    columns = [c for c in want.columns if c not in ("workspace", "page_no", "pos")]
    assert_same_rows(spark_rows(again, columns), spark_rows(want, columns), "channels")
    assert len(json.loads(Q.export_channels_json(spark, odd_dir).first().json)) == 18


def test_error_answers(spark, odd_dir):
    expected = set()
    for name in ("history_pages", "legacy_pages", "channel_pages", "user_pages", "team_pages", "emoji_pages"):
        for row in pq.read_table(os.path.join(odd_dir, f"{name}.parquet")).to_pylist():
            try:
                body = json.loads(row["body"])
            except (TypeError, ValueError):
                continue
            if isinstance(body, dict) and isinstance(body.get("ok"), bool) and isinstance(body.get("error"), str):
                expected.add((name, row["page_id"], row["workspace"], json.dumps({"error": body["error"], "ok": body["ok"]})))
    got = Q.export_errors_json(spark, odd_dir)
    assert expected
    assert_same_rows(spark_rows(got, got.columns, {"json"}), list(expected), "errors")


def test_transcripts_and_replies_are_written(spark, sf0001, scratch_dir):
    O.write_transcripts(spark, sf0001, f"{scratch_dir}/lines")
    assert spark.read.parquet(f"{scratch_dir}/lines").count() == Q.channel_transcripts(spark, sf0001).count() > 0
    O.write_thread_replies(spark, sf0001, scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/thread_replies").count() == Q.thread_reply_messages(spark, sf0001).count() > 0
