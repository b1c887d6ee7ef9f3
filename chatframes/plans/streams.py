"""Streaming jobs run to completion over a folder of landed tables.

Each function streams ``history_pages`` from ``data_dir``, processes every
file that is there, and returns the job's output table.  State, checkpoints
and outputs go to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatframes.plans.queries import blocked
from chatframes.session import configure, scratch_path
from chatframes.streaming import jobs as J

HISTORY_TABLE = "history_pages.parquet"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table as a file stream, whether it is one file or a folder of them.

    Spark streams folders only, so a single file is picked by name from its folder.
    """
    configure(spark)
    table = f"{data_dir.rstrip('/')}/{HISTORY_TABLE}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return J.history_page_stream(spark, table)
    return J.history_page_stream(spark, data_dir, glob=HISTORY_TABLE)


def _empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def accepted_pages_stream(spark, data_dir):
    root = scratch_path(spark, "accepted-pages-stream")
    J.start_accepted_pages(_stream(spark, data_dir), root).awaitTermination()
    return J.read_accepted_pages(spark, root)


def conversation_sieve_stream(spark, data_dir):
    root = scratch_path(spark, "conversation-sieve-stream")
    J.start_conversation_sieve(_stream(spark, data_dir), blocked(spark, data_dir),
                               root).awaitTermination()
    out = J.read_sieve_bucket(spark, root, "long")
    if out is None:
        return _empty_like(spark, "workspace string, channel_id string, page_no int, pos int, "
                                  "bucket string, ts string, user string, mention_count int")
    return out.select("workspace", "channel_id", "page_no", "pos", "bucket", "ts", "user",
                      "mention_count")


def file_shares_stream(spark, data_dir):
    root = scratch_path(spark, "file-shares-stream")
    J.start_file_shares(_stream(spark, data_dir), blocked(spark, data_dir), root).awaitTermination()
    out = J.read_file_shares(spark, root)
    if out is None:
        return _empty_like(spark, "workspace string, channel_id string, page_no int, pos int, user string, bot_id string, "
                                  "username string, ts string, text string, file_id string, comment_count int, comments "
                                  "array<struct<id:string,timestamp:bigint,user:string>>, comment string, mentions array<string>")
    return out


def hourly_messages_stream(spark, data_dir):
    root = scratch_path(spark, "hourly-messages-stream")
    J.start_hourly_messages(_stream(spark, data_dir), root).awaitTermination()
    out = J.read_counts(spark, root, J.HOURLY_KEY)
    if out is None:
        return _empty_like(spark, "workspace string, channel_id string, hour timestamp, "
                                  "messages bigint, authors bigint")
    return out.select(*J.HOURLY_KEY, "messages", "authors")


def mention_totals_stream(spark, data_dir):
    root = scratch_path(spark, "mention-totals-stream")
    J.start_mention_totals(_stream(spark, data_dir), blocked(spark, data_dir),
                           root).awaitTermination()
    out = J.read_counts(spark, root, J.MENTION_KEY)
    if out is None:
        return _empty_like(spark, "workspace string, mentioned string, mentions bigint")
    return out.select(*J.MENTION_KEY, "mentions")


def fetch_health_stream(spark, data_dir):
    root = scratch_path(spark, "fetch-health-stream")
    J.start_fetch_health(_stream(spark, data_dir), root).awaitTermination()
    out = J.read_fetch_health(spark, root)
    if out is None:
        return _empty_like(spark, "workspace string, window_start timestamp, responses bigint, "
                                  "rate_limited bigint, server_errors bigint, unparsable bigint")
    return out
