"""The conversation sieve: route history messages into five buckets.

Buckets overlap and do not cover the input:

* bot: ``bot_message`` subtype;
* user_attachment: no subtype, no bot id, an attachments array;
* file_share: ``file_share`` with a file object and a non-empty username,
  joined to the comments on the same file;
* file_comment: every ``file_comment``;
* other: every message whose subtype is none of the three above.

Only the file-share bucket needs a shuffle (one window over the narrow share
and comment rows); the long form and the per-channel counts are computed
from bucket predicates in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframes.functions import json_fields as J
from chatframes.functions.mentions import has_mention
from chatframes.operators import messages as M
from chatframes.operators.mentions import all_mentions_col, comment_mentions_col
from chatframes.operators.messages import K

BUCKETS = ["bot", "user_attachment", "file_share", "file_comment", "other"]
ROUTED_ELSEWHERE = ["file_share", "file_comment", "bot_message"]

REF_TYPE = "struct<id:string,timestamp:bigint,user:string>"


def _len_or_zero(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)).cast("int")


def _array_len(path: str) -> Column:
    return F.size(J.array_at(F.col("msg"), path)).cast("int")


# ---------------------------------------------------------------- predicates

def in_bot() -> Column:
    return M.is_message() & M.subtype_is("bot_message")


def in_user_attachment() -> Column:
    return (M.is_message() & J.is_array(F.col("msg"), "$.attachments")
            & M.subtype_str().isNull() & M.bot_id_str().isNull())


def is_share() -> Column:
    """A file share that qualifies for the bucket (named user, file object)."""
    username = M.username_str()
    return (M.is_message() & M.subtype_is("file_share") & J.is_object(F.col("msg"), "$.file")
            & F.coalesce(username != "", F.lit(False)))


def in_file_comment() -> Column:
    return M.is_message() & M.subtype_is("file_comment")


def in_other() -> Column:
    return M.is_message() & ~F.coalesce(M.subtype_str().isin(*ROUTED_ELSEWHERE), F.lit(False))


# ---------------------------------------------------------------- buckets

def bot_messages(messages: DataFrame, blocked: list[str], tags: Iterable[str] = ()) -> DataFrame:
    return messages.filter(in_bot()).select(
        *K,
        F.coalesce(M.ts_str(), F.lit(M.MISSING_TS)).alias("ts"),
        F.coalesce(M.text_str(), F.lit(M.MISSING_TEXT)).alias("text"),
        M.username_str().alias("username"),
        M.bot_id_str().alias("bot_id"),
        _array_len("$.attachments").alias("attachment_count"),
        _len_or_zero(J.array_at(F.col("msg"), "$.reactions")).alias("reaction_count"),
        _len_or_zero(J.array_at(F.col("msg"), "$.replies")).alias("reply_count"),
        all_mentions_col(blocked).alias("mentions"), *tags)


def user_attachment_messages(messages: DataFrame, blocked: list[str], tags: Iterable[str] = ()) -> DataFrame:
    return messages.filter(in_user_attachment()).select(
        *K,
        M.user_str().alias("user"),
        F.coalesce(M.ts_str(), F.lit(M.MISSING_TS)).alias("ts"),
        F.coalesce(M.text_str(), F.lit(M.MISSING_TEXT)).alias("text"),
        _array_len("$.attachments").alias("attachment_count"),
        _len_or_zero(J.array_at(F.col("msg"), "$.reactions")).alias("reaction_count"),
        _len_or_zero(J.array_at(F.col("msg"), "$.replies")).alias("reply_count"),
        all_mentions_col(blocked).alias("mentions"), *tags)


def comment_user() -> Column:
    return J.string_or(F.col("msg"), "$.comment.user", M.MISSING_COMMENT_USER)


def file_comment_messages(messages: DataFrame, blocked: list[str], tags: Iterable[str] = ()) -> DataFrame:
    reactions = _len_or_zero(J.array_at(F.col("msg"), "$.comment.reactions"))
    return messages.filter(in_file_comment()).select(
        *K,
        F.coalesce(M.ts_str(), F.lit(M.MISSING_TS)).alias("ts"),
        F.coalesce(M.text_str(), F.lit(M.MISSING_TEXT)).alias("text"),
        M.file_id().alias("file_id"),
        comment_user().alias("user"),
        reactions.alias("reaction_count"),
        comment_mentions_col(blocked).alias("mentions"),
        notable_comment(blocked).alias("comment"), *tags)


def with_mentions(blocked: list[str]) -> Column:
    """The message document, with its mentions written into it if there are any."""
    mentions = all_mentions_col(blocked)
    return F.when(F.size(mentions) > 0,
                  M.set_json_key(F.col("msg"), "mentions", J.to_variant(mentions))).otherwise(F.col("msg"))


def notable_comment(blocked: list[str]) -> Column:
    """The text of a file comment that has reactions or mentions, else null."""
    reactions = _len_or_zero(J.array_at(F.col("msg"), "$.comment.reactions"))
    notable = (reactions > 0) | (F.size(comment_mentions_col(blocked)) > 0)
    return F.when(notable, J.string_at(F.col("msg"), "$.comment.comment"))


def other_messages(messages: DataFrame, blocked: list[str], tags: Iterable[str] = ()) -> DataFrame:
    mentions = all_mentions_col(blocked)
    return messages.filter(in_other()).select(
        *K,
        F.coalesce(M.subtype_str(), F.lit(M.MISSING_SUBTYPE)).alias("subtype"),
        M.user_str().alias("user"),
        F.coalesce(M.ts_str(), F.lit(M.MISSING_TS)).alias("ts"),
        F.size(mentions).cast("int").alias("mention_count"),
        J.json_text(with_mentions(blocked)).alias("msg"), *tags)


# ---------------------------------------------------------------- joins

def comment_ref() -> Column:
    """Reference of a file comment: (id, timestamp, user) or ('', 0, '')."""
    c = "$.comment"
    good = (J.is_object(F.col("msg"), c) & J.is_string(F.col("msg"), f"{c}.id")
            & J.is_int(F.col("msg"), f"{c}.timestamp") & J.is_string(F.col("msg"), f"{c}.user"))
    return F.when(good, F.struct(
        J.string_at(F.col("msg"), f"{c}.id").alias("id"),
        J.int_at(F.col("msg"), f"{c}.timestamp").alias("timestamp"),
        J.string_at(F.col("msg"), f"{c}.user").alias("user"),
    )).otherwise(F.lit(None).cast(REF_TYPE)).alias("ref")


# Groups that a channel's shares without a file id are dealt into.
UNNAMED_GROUPS = 64


def _scope_keys(scope: str) -> list[str]:
    if scope not in ("channel", "page"):
        raise ValueError("scope must be 'channel' or 'page'")
    return ["workspace", "channel_id"] + (["page_no"] if scope == "page" else [])


def _share_and_comment_rows(messages: DataFrame, share_columns: dict[str, Column], *tags: str) -> DataFrame:
    """Qualifying shares and matchable file comments as one narrow table, with the ``tags`` columns."""
    share = is_share()
    default_ref = F.struct(F.lit("").alias("id"), F.lit(0).cast("bigint").alias("timestamp"),
                           F.lit("").alias("user"))
    rows = messages.filter(share | in_file_comment()).select(
        *K, *tags, share.alias("is_share"),
        F.when(share, M.file_id()).otherwise(J.string_at(F.col("msg"), "$.file.id")).alias("file_id"),
        F.when(~share, F.coalesce(comment_ref(), default_ref)).alias("ref"),
        *[F.when(share, c).alias(name) for name, c in share_columns.items()])
    return rows.filter(F.col("file_id").isNotNull())


def _attach_comments(rows: DataFrame, scope: str) -> DataFrame:
    """Shares from ``rows`` with their matching comment references in order.

    One window over (workspace, channel_id[, page_no], file_id) ordered by
    (page_no, pos) gives every row the group's comment list, so the bodies
    are scanned and parsed once and the rows are shuffled once; the window
    buffer spills, so a large group does not have to fit in memory.
    """
    keys = _scope_keys(scope)
    # Shares without a file id all have the same stand-in. They are dealt into groups of their
    # own, and a comment that names the stand-in goes to each of them.
    unnamed = F.col("file_id") == M.MISSING_FILE_ID
    own = F.pmod(F.xxhash64("page_no", "pos"), F.lit(UNNAMED_GROUPS)).cast("int")
    part = F.explode(F.when(unnamed & F.col("is_share"), F.array(own))
                     .when(unnamed, F.sequence(F.lit(0), F.lit(UNNAMED_GROUPS - 1))).otherwise(F.array(F.lit(0))))
    group = (Window.partitionBy(*keys, "file_id", "part").orderBy("page_no", "pos")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    listed = F.collect_list(F.when(~F.col("is_share"), F.col("ref"))).over(group)
    return (rows.withColumn("part", part).withColumn("comments", listed)
            .filter(F.col("is_share")).drop("is_share", "ref", "part"))


def share_comments(messages: DataFrame, scope: str = "channel") -> DataFrame:
    """Attach to each qualifying share the comments on the same file.

    ``scope="channel"`` matches comments anywhere in the same channel;
    ``scope="page"`` only on the same landed page.  Comments come in order of
    (page_no, pos), and there is exactly one row per share.
    """
    out = _attach_comments(_share_and_comment_rows(messages, {}), scope)
    return out.select(*K, "file_id", F.size("comments").cast("int").alias("comment_count"),
                      "comments")


def share_parts(messages: DataFrame, blocked: list[str], more: dict[str, Column] | None = None, *tags: str) -> DataFrame:
    """What :func:`complete_shares` needs to know of each file share and file comment.

    ``more`` names further columns to read from the shares, and ``tags`` columns to pass on.
    """
    ic_text = J.string_at(F.col("msg"), "$.file.initial_comment.comment")
    msg = F.col("msg")
    share_columns = {
        "user": M.user_str(),
        "bot_id": M.bot_id_str(),
        "username": M.username_str(),
        "ts": F.coalesce(M.ts_str(), F.lit(M.MISSING_TS)),
        "text": F.coalesce(M.text_str(), F.lit(M.MISSING_TEXT)),
        "ic": M.initial_comment_ref(),
        "comment": F.when(has_mention(ic_text) & M.initial_comment_valid(), ic_text)
        .otherwise(F.lit("")),
        "mentions": all_mentions_col(blocked),
        **(more or {}),
    }
    return _share_and_comment_rows(messages, share_columns, *tags)


def complete_shares(parts: DataFrame, scope: str = "channel", more: Iterable[str] = ()) -> DataFrame:
    """File shares with the comments of their files, from the parts of all their pages."""
    out = _attach_comments(parts, scope)
    comments = F.when(F.col("ic").isNotNull(), F.concat("comments", F.array("ic"))) \
        .otherwise(F.col("comments"))
    return out.select(
        *K, "user", "bot_id", "username", "ts", "text", "file_id",
        F.size(comments).cast("int").alias("comment_count"),
        comments.alias("comments"), "comment", "mentions", *more)


def file_share_messages(messages: DataFrame, blocked: list[str],
                        scope: str = "channel", more: dict[str, Column] | None = None) -> DataFrame:
    """The file-share bucket: file, joined comments + initial comment, mentions.

    ``more`` names further columns to read from each share's message.
    """
    return complete_shares(share_parts(messages, blocked, more), scope, more or ())


# ---------------------------------------------------------------- long form

def bucket_entries(blocked: list[str]) -> Column:
    """array<struct<bucket, user>> of the buckets a message falls into."""
    user = M.user_str()
    entries = [
        F.when(in_bot(), F.struct(F.lit("bot").alias("bucket"),
                                  F.lit(None).cast("string").alias("user"))),
        F.when(in_user_attachment(), F.struct(F.lit("user_attachment").alias("bucket"),
                                              user.alias("user"))),
        F.when(is_share(), F.struct(F.lit("file_share").alias("bucket"), user.alias("user"))),
        F.when(in_file_comment(), F.struct(F.lit("file_comment").alias("bucket"),
                                           comment_user().alias("user"))),
        F.when(in_other(), F.struct(F.lit("other").alias("bucket"), user.alias("user"))),
    ]
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def _bucket_in_long_form(name: str, table: DataFrame, tags: Iterable[str]) -> DataFrame:
    user = F.col("user") if name != "bot" else F.lit(None).cast("string")
    mention_count = F.col("mention_count") if "mention_count" in table.columns else F.size("mentions").cast("int")
    return table.select(*K, F.lit(name).alias("bucket"), "ts", user.alias("user"), mention_count.alias("mention_count"), *tags)


def sieve_long(messages: DataFrame, blocked: list[str], tags: Iterable[str] = (),
               stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Long form of the sieve: one row per (message, bucket) membership.

    The comment scope changes only the comment lists, not bucket membership,
    user or mention counts, so the long form needs no join. Where the bucket tables
    are ``stored`` already, it is put together from a few of their columns, and the
    messages aren't searched for mentions again.
    """
    if stored is not None:
        return reduce(DataFrame.unionByName, [_bucket_in_long_form(name, table, tags) for name, table in stored.items()])
    mention_count = F.when(in_file_comment(), F.size(comment_mentions_col(blocked))) \
        .otherwise(F.size(all_mentions_col(blocked)))
    rows = messages.select(
        *K, F.coalesce(M.ts_str(), F.lit(M.MISSING_TS)).alias("ts"),
        mention_count.cast("int").alias("mention_count"),
        bucket_entries(blocked).alias("entries"), *tags)
    return (rows.select(*K, "ts", "mention_count", F.explode("entries").alias("e"), *tags)
            .select(*K, F.col("e.bucket").alias("bucket"), "ts",
                    F.col("e.user").alias("user"), "mention_count", *tags))


def sieve(messages: DataFrame, blocked: list[str], scope: str = "channel",
          tags: Iterable[str] = (), store: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """The five bucket tables plus the long form, keyed by bucket name.

    ``tags`` names columns of the messages to pass on to every table. ``store`` writes the
    table of a name and returns it as stored, so that the long form can be made from it.
    """
    tables = {
        "bot": bot_messages(messages, blocked, tags),
        "user_attachment": user_attachment_messages(messages, blocked, tags),
        "file_share": file_share_messages(messages, blocked, scope, {t: F.col(t) for t in tags}),
        "file_comment": file_comment_messages(messages, blocked, tags),
        "other": other_messages(messages, blocked, tags),
    }
    if store is None:
        return tables | {"long": sieve_long(messages, blocked, tags)}
    stored = {name: store(name, table) for name, table in tables.items()}
    return stored | {"long": store("long", sieve_long(messages, blocked, tags, stored))}


def sieve_bucket_counts(messages: DataFrame, blocked: list[str]) -> DataFrame:
    """Per channel: messages, bucket sizes, unrouted messages and mentions."""
    is_msg = M.is_message()
    flags = messages.select(
        "workspace", "channel_id",
        is_msg.alias("m"), in_bot().alias("b"), in_user_attachment().alias("u"),
        is_share().alias("s"), in_file_comment().alias("c"), in_other().alias("o"),
        F.when(is_msg, F.size(all_mentions_col(blocked))).otherwise(0).alias("n"))
    routed = F.col("b") | F.col("u") | F.col("s") | F.col("c") | F.col("o")

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return flags.groupBy("workspace", "channel_id").agg(
        F.count(F.lit(1)).alias("messages"),
        count_if(~F.col("m")).alias("non_message"),
        count_if(F.col("b")).alias("bot"),
        count_if(F.col("u")).alias("user_attachment"),
        count_if(F.col("s")).alias("file_share"),
        count_if(F.col("c")).alias("file_comment"),
        count_if(F.col("o")).alias("other"),
        count_if(~routed).alias("unrouted"),
        F.sum("n").cast("bigint").alias("mentions"))
