"""Mention mining over history messages.

A message's subtype decides whether its text may be mined: subtypes in the
configured blocked set (joins, topic changes, pins...) are system messages
whose text names users without addressing them.  File shares and file
comments are still mined in their own comment fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframes.functions import json_fields as J
from chatframes.functions.mentions import empty_strings, mention_ids
from chatframes.operators.messages import K, subtype_is, subtype_str, text_str

# The default blocked subtypes: system messages whose text is not mined.
DEFAULT_BLOCKED = [
    "channel_archive", "channel_join", "channel_leave", "channel_name",
    "channel_purpose", "channel_topic", "channel_unarchive",
    "group_archive", "group_join", "group_leave", "group_name",
    "group_purpose", "group_topic", "group_unarchive",
    "file_mention", "file_share", "file_comment", "pinned_item",
    "unpinned_item", "bot_add", "bot_remove",
]


def eligible(blocked: list[str]) -> Column:
    """True unless the subtype is a string in the blocked set (exact match)."""
    if not blocked:
        return F.lit(True)
    return ~F.coalesce(subtype_str().isin(*blocked), F.lit(False))


def _mined(gate: Column, text: Column) -> Column:
    return F.when(gate & text.isNotNull(), mention_ids(text)).otherwise(empty_strings())


def text_mentions_col(blocked: list[str]) -> Column:
    return _mined(eligible(blocked), text_str())


def share_mentions_col(blocked: list[str]) -> Column:
    gate = eligible(blocked) | subtype_is("file_share")
    return _mined(gate, J.string_at(F.col("msg"), "$.file.initial_comment.comment"))


def comment_mentions_col(blocked: list[str]) -> Column:
    gate = eligible(blocked) | subtype_is("file_comment")
    return _mined(gate, J.string_at(F.col("msg"), "$.comment.comment"))


def all_mentions_col(blocked: list[str]) -> Column:
    """Text, then initial-comment, then comment mentions; repeats kept."""
    return F.concat(text_mentions_col(blocked), share_mentions_col(blocked),
                    comment_mentions_col(blocked))


def mention_eligible(messages: DataFrame, blocked: list[str]) -> DataFrame:
    from chatframes.operators.messages import MISSING_SUBTYPE
    return messages.select(
        *K, F.coalesce(subtype_str(), F.lit(MISSING_SUBTYPE)).alias("subtype"),
        eligible(blocked).alias("eligible"))


def text_mentions(messages: DataFrame, blocked: list[str]) -> DataFrame:
    return messages.select(*K, text_mentions_col(blocked).alias("mentions"))


def share_mentions(messages: DataFrame, blocked: list[str]) -> DataFrame:
    return messages.select(*K, share_mentions_col(blocked).alias("mentions"))


def comment_mentions(messages: DataFrame, blocked: list[str]) -> DataFrame:
    return messages.select(*K, comment_mentions_col(blocked).alias("mentions"))


def all_mentions(messages: DataFrame, blocked: list[str]) -> DataFrame:
    m = all_mentions_col(blocked)
    return messages.select(*K, m.alias("mentions")).withColumn(
        "mention_count", F.size("mentions").cast("int"))


def extract_mentions(df: DataFrame, text: Column, keys: list[str]) -> DataFrame:
    """One row per mention in ``text``, in order: keys, mention_pos, mentioned."""
    return (df.select(*keys, mention_ids(text).alias("m"))
            .select(*keys, F.posexplode("m").alias("mention_pos", "mentioned")))


def message_mentions(messages: DataFrame) -> DataFrame:
    """Every mention in every message's text, with no subtype gating."""
    return extract_mentions(messages, text_str(), K)
