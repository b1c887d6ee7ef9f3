"""User groups, and whom a mention of one reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.functions import json_fields as J
from chatframes.operators import messages as M
from chatframes.operators.mentions import eligible
from chatframes.operators.pages import accepted_page_rows
from chatframes.operators.records import explode_objects, latest_per_key
from chatframes.operators.threads import thread_replies

# A group's id, with an optional label of any text.
GROUP_MENTION = r"<!subteam\^([A-Za-z0-9]+)(?:\|[^>]*)?>"


def current_groups(group_pages: DataFrame) -> DataFrame:
    """The current record of each (workspace, group_id): handle and members, disabled groups included."""
    docs = J.with_doc(accepted_page_rows(group_pages)).select("workspace", "page_no", "fetched_at", "doc")
    rec = F.col("rec")
    users = F.filter(J.array_at(rec, "$.users"), lambda u: J.is_string(u))
    groups = explode_objects(docs, J.array_at(F.col("doc"), "$.usergroups"), ["workspace", "page_no", "fetched_at"]).select(
        "workspace", "page_no", "fetched_at", "pos", J.string_at(rec, "$.id").alias("group_id"),
        J.string_at(rec, "$.handle").alias("handle"), F.array_sort(F.array_distinct(J.strings_of(users))).alias("members"))
    return latest_per_key(groups.filter(F.col("group_id").isNotNull()), ["workspace", "group_id"],
                          ["fetched_at", "page_no", "pos"]).select("workspace", "group_id", "handle", "members")


def group_mention_members(messages: DataFrame, reply_pages: DataFrame, group_pages: DataFrame,
                          blocked: list[str]) -> DataFrame:
    """One row per mention of a user group in messages and thread replies, with its members.

    Only the place of each mention is joined to the groups, not the text.
    """
    key = ["source", "workspace", "channel_id", "thread_ts", "page_no", "pos"]

    def mentioned(rows: DataFrame, source: str) -> DataFrame:
        mined = F.when(eligible(blocked), M.text_str())
        return (rows.withColumn("source", F.lit(source))
                .select(*key, F.posexplode(F.regexp_extract_all(mined, F.lit(GROUP_MENTION), 1)).alias("mention_pos", "group_id")))

    found = mentioned(messages.withColumn("thread_ts", F.lit("")), "history").unionByName(
        mentioned(thread_replies(reply_pages), "reply"))
    groups = current_groups(group_pages).withColumn("known", F.lit(True))
    return found.join(groups, ["workspace", "group_id"], "left").select(
        *key, "mention_pos", "group_id", F.coalesce("known", F.lit(False)).alias("known"), "handle",
        F.coalesce("members", F.array().cast("array<string>")).alias("members"))
