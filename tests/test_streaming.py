"""Streaming jobs equal their batch definitions, whatever the arrival order,
batch sizes and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatframes.operators import activity as A
from chatframes.operators import pages as P
from chatframes.operators import sieve as S
from chatframes.plans import queries as Q
from chatframes.streaming import jobs as J

from tests.compare import assert_same_rows, spark_rows

PARTS = 4


def split_landing(src_dir: str, out_dir: str, parts: int = PARTS, seed: int = 7) -> list[str]:
    """Shuffle the history page rows and write them as several files, so a
    stream sees them in a different order and in several batches."""
    table = pq.read_table(os.path.join(src_dir, "history_pages.parquet")).to_pandas()
    table = table.sample(frac=1.0, random_state=seed).reset_index(drop=True)
    files = []
    for i in range(parts):
        chunk = table.iloc[i::parts]
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False)
        files.append(path)
    return files


def run_in_two_halves(spark, odd_dir, scratch_dir, start):
    """Land half of the files, run, land the rest, run again (a restart)."""
    landing = os.path.join(scratch_dir, "landing")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(landing)
    os.makedirs(staging)
    files = split_landing(odd_dir, staging)
    root = os.path.join(scratch_dir, "job")
    for i, path in enumerate(files):
        shutil.copyfile(path, os.path.join(landing, os.path.basename(path)))
        if i in (PARTS // 2 - 1, PARTS - 1):
            stream = J.history_page_stream(spark, landing, max_files_per_trigger=1)
            start(stream, root).awaitTermination()
    return root


def test_accepted_pages_stream(spark, odd_dir, scratch_dir):
    root = run_in_two_halves(spark, odd_dir, scratch_dir, J.start_accepted_pages)
    got = J.read_accepted_pages(spark, root)
    want = Q.accepted_pages(spark, odd_dir).filter(F.col("source") == "history_pages")
    cols = want.columns
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols), "accepted_pages_stream")


def test_conversation_sieve_stream(spark, odd_dir, scratch_dir):
    blocked = Q.blocked(spark, odd_dir)
    root = run_in_two_halves(spark, odd_dir, scratch_dir,
                             lambda s, r: J.start_conversation_sieve(s, blocked, r))
    got = J.read_sieve_bucket(spark, root, "long")
    want = Q.conversation_sieve(spark, odd_dir)
    cols = want.columns
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols), "conversation_sieve_stream")
    shares = J.read_sieve_bucket(spark, root, "file_share")
    want_shares = Q.file_share_messages_page_scope(spark, odd_dir)
    cols = want_shares.columns
    assert_same_rows(spark_rows(shares, cols), spark_rows(want_shares, cols), "file_share bucket")


def test_file_shares_stream(spark, odd_dir, scratch_dir):
    """Comments that land after their shares, on other pages, join them all the same."""
    blocked = Q.blocked(spark, odd_dir)
    root = run_in_two_halves(spark, odd_dir, scratch_dir, lambda s, r: J.start_file_shares(s, blocked, r))
    got, want = J.read_file_shares(spark, root), Q.file_share_messages(spark, odd_dir)
    assert got.columns == want.columns
    assert_same_rows(spark_rows(got, want.columns), spark_rows(want, want.columns), "file_shares_stream")


def test_hourly_messages_stream(spark, odd_dir, scratch_dir):
    root = run_in_two_halves(spark, odd_dir, scratch_dir, J.start_hourly_messages)
    got = J.read_counts(spark, root, J.HOURLY_KEY)
    want = A.hourly_messages(Q.history(spark, odd_dir))
    cols = want.columns
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols), "hourly_messages_stream")


def test_mention_totals_stream(spark, odd_dir, scratch_dir):
    blocked = Q.blocked(spark, odd_dir)
    root = run_in_two_halves(spark, odd_dir, scratch_dir,
                             lambda s, r: J.start_mention_totals(s, blocked, r))
    got = J.read_counts(spark, root, J.MENTION_KEY)
    want = Q.mentions_by_user(spark, odd_dir).select("workspace", "mentioned", "mentions")
    cols = want.columns
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols), "mention_totals_stream")


def test_mentions_are_mined_once(spark, odd_dir):
    """Each message has three texts that may name users, and each of them is searched once."""
    mentions = A.mention_rows(Q.history(spark, odd_dir), Q.blocked(spark, odd_dir))
    plan = mentions.groupBy("mentioned").count()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 3


def test_only_accepted_pages_parse_bodies_for_the_ledger(spark, odd_dir, scratch_dir):
    """Other streams parse each body once, for its messages."""
    for name, start in (("pages", J.start_accepted_pages), ("hours", J.start_hourly_messages)):
        root = os.path.join(scratch_dir, name)
        start(J.history_page_stream(spark, odd_dir, glob="history_pages.parquet"), root).awaitTermination()
        assert ("parsed" in spark.read.parquet(f"{root}/pages").columns) == (name == "pages")


def test_fetch_health_stream(spark, odd_dir, scratch_dir):
    root = run_in_two_halves(spark, odd_dir, scratch_dir, J.start_fetch_health)
    got = J.read_fetch_health(spark, root)
    want = P.fetch_health(Q.pages(spark, odd_dir, "history_pages"))
    cols = want.columns
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols), "fetch_health_stream")


@pytest.mark.parametrize("name", ["accepted_pages_stream", "hourly_messages_stream"])
def test_registered_stream_jobs_run(spark, sf0001, name):
    from chatframes.plans import streams
    df = getattr(streams, name)(spark, sf0001)
    assert df.count() > 0


def test_messages_keep_their_page_without_a_join(spark, odd_dir):
    """Every bucket table gets the page id from the messages; joining it would send messages through the driver."""
    tables = S.sieve(Q.history(spark, odd_dir), Q.blocked(spark, odd_dir), "page", ["page_id"])
    pages = {r.page_id for r in Q.history(spark, odd_dir).select("page_id").distinct().collect()}
    found = set()
    for name, table in S.sieve(spark.createDataFrame([], Q.history(spark, odd_dir).schema), [], "page", ["page_id"]).items():
        assert "Join" not in table._jdf.queryExecution().optimizedPlan().toString(), name
        found |= {r.page_id for r in tables[name].select("page_id").distinct().collect()}
    assert found and found <= pages


def test_ledger_writes_one_file_a_bucket(spark, scratch_dir):
    """Pages of two channels, made up for the test and landed in many files."""
    landing = os.path.join(scratch_dir, "landing")
    (spark.range(64).select(
        F.col("id").alias("page_id"), F.lit("w").alias("workspace"), F.concat(F.lit("C"), F.col("id") % 2).alias("channel_id"),
        F.col("id").cast("int").alias("page_no"), F.lit("").alias("cursor"), F.lit(200).alias("status"),
        F.timestamp_seconds("id").alias("fetched_at"), F.lit('{"messages": []}').alias("body"))
     .repartition(16).write.parquet(landing))
    root = os.path.join(scratch_dir, "job")
    J.start_accepted_pages(J.history_page_stream(spark, landing), root).awaitTermination()
    assert J.read_accepted_pages(spark, root).count() == 64
    buckets = [[f for f in files if f.endswith(".parquet")] for at, _, files in os.walk(f"{root}/pages") if "bucket=" in at]
    assert [len(files) for files in buckets] == [1, 1]


def test_file_shares_write_one_file_a_bucket(spark, scratch_dir):
    """Shares and comments of two channels, made up for the test and landed in many files."""
    landing = os.path.join(scratch_dir, "landing")
    body = ('{"messages": [{"type": "message", "subtype": "file_share", "username": "ann", "file": {"id": "F1"}}, '
            '{"type": "message", "subtype": "file_comment", "file": {"id": "F1"}}]}')
    (spark.range(64).select(
        F.col("id").alias("page_id"), F.lit("w").alias("workspace"), F.concat(F.lit("C"), F.col("id") % 2).alias("channel_id"),
        F.col("id").cast("int").alias("page_no"), F.lit("").alias("cursor"), F.lit(200).alias("status"),
        F.timestamp_seconds("id").alias("fetched_at"), F.lit(body).alias("body"))
     .repartition(16).write.parquet(landing))
    root = os.path.join(scratch_dir, "job")
    J.start_file_shares(J.history_page_stream(spark, landing), [], root).awaitTermination()
    assert [r.comment_count for r in J.read_file_shares(spark, root).collect()] == [32] * 64
    for table in ("parts", "shares"):
        buckets = [[f for f in files if f.endswith(".parquet")]
                   for at, _, files in os.walk(f"{root}/{table}") if "bucket=" in at]
        assert [len(files) for files in buckets] == [1, 1], table
