"""Thread replies: their full texts, and threads whose replies are missing.

History only lists a thread's replies by time and user. Their texts come from
pages of their own, requested thread by thread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.functions import json_fields as J
from chatframes.operators import messages as M
from chatframes.operators.mentions import all_mentions_col
from chatframes.operators.pages import accepted_page_rows
from chatframes.sources.landed import thread_of_target

THREAD = ["workspace", "channel_id", "thread_ts"]


def thread_replies(reply_pages: DataFrame) -> DataFrame:
    """Reply messages of accepted reply pages, without the threads' parents.

    Each pull of ``reply_pages`` is one thread; its ``channel_id`` names both.
    """
    channel, thread = thread_of_target(F.col("channel_id"))
    replies = M.explode_messages(accepted_page_rows(reply_pages)).withColumns(
        {"thread_ts": thread, "channel_id": channel})
    return replies.filter(~M.ts_str().eqNullSafe(F.col("thread_ts")))


def thread_reply_messages(reply_pages: DataFrame, blocked: list[str]) -> DataFrame:
    """Every landed reply with the fields of a message and its mentions."""
    return thread_replies(reply_pages).select(
        *THREAD, "page_no", "pos", *M.field_columns(), all_mentions_col(blocked).alias("mentions")).drop("username")


def thread_reply_gaps(messages: DataFrame, reply_pages: DataFrame) -> DataFrame:
    """Per thread in the history, how many of its listed replies landed, and how many others.

    Listed and landed times meet in one grouping by time, which stays small for
    any thread, and are then counted per thread.
    """
    listed = F.transform(J.array_at(F.col("msg"), "$.replies"), lambda r: F.when(J.is_object(r), J.string_at(r, "$.ts")))
    parents = messages.filter(M.is_message() & M.ts_str().isNotNull()).select(
        "workspace", "channel_id", M.ts_str().alias("thread_ts"), listed.alias("times")).filter(F.size("times") > 0)

    def marks(rows: DataFrame, mark: str, time=None) -> DataFrame:
        return rows.select(*THREAD, (F.lit(None).cast("string") if time is None else time).alias("time"), F.lit(mark).alias("mark"))

    # The empty time stands for the parent itself.
    known = parents.select(*THREAD, F.explode(F.array_union(F.array(F.lit("")), F.array_compact("times"))).alias("time"))
    channel, thread = thread_of_target(F.col("channel_id"))
    asked = reply_pages.select("workspace", channel.alias("channel_id"), thread.alias("thread_ts"))
    landed = thread_replies(reply_pages).filter(M.ts_str().isNotNull())
    times = (marks(known, "listed", F.col("time")).unionByName(marks(landed, "landed", M.ts_str()))
             .unionByName(marks(asked, "asked")).groupBy(*THREAD, "time")
             .agg(*[F.bool_or(F.col("mark") == m).alias(m) for m in ("listed", "landed", "asked")]))
    real = F.col("time") != ""
    return (times.groupBy(*THREAD).agg(
        F.count_if(F.col("listed") & real).alias("listed"), F.count_if("landed").alias("landed"),
        F.count_if(F.col("listed") & real & ~F.col("landed")).alias("missing"),
        F.count_if(F.col("landed") & ~(F.col("listed") & real)).alias("unlisted"),
        F.bool_or("asked").alias("fetched"), F.bool_or(F.col("listed") & ~real).alias("parent"))
        .filter("parent").drop("parent"))
