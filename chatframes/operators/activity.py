"""Activity reports over history messages and the directories.

All of these are aggregations with map-side partial aggregation; the only
windows run over already-aggregated rows or over time buckets of one user,
so a hot channel or user never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframes.functions import json_fields as J
from chatframes.functions.times import utc_date
from chatframes.functions.topk import top_k_with_ties
from chatframes.operators import messages as M
from chatframes.operators.messages import K
from chatframes.operators.mentions import all_mentions_col


def message_facts(messages: DataFrame, blocked: list[str] | None = None) -> DataFrame:
    """Narrow per-message columns the reports share (is_message rows only)."""
    cols = [*K, "page_id", M.user_str().alias("user"), M.event_time().alias("event_time")]
    if blocked is not None:
        cols.append(all_mentions_col(blocked).alias("mentions"))
    return messages.filter(M.is_message()).select(*cols)


def mention_rows(messages: DataFrame, blocked: list[str]) -> DataFrame:
    """One row per mention occurrence of is_message messages.

    The mentions are mined where they are exploded. Exploding a column of them would
    make Spark first filter messages by its size, and mine each message twice.
    """
    return messages.filter(M.is_message()).select(
        *K, "page_id", M.user_str().alias("user"), M.event_time().alias("event_time"),
        F.explode(all_mentions_col(blocked)).alias("mentioned"))


def _directory_flags(users: DataFrame, id_col: str) -> DataFrame:
    return users.select("workspace", F.col("id").alias(id_col), F.lit(True).alias("known"),
                        "deleted", "is_bot", "real_name")


def user_activity(messages: DataFrame, blocked: list[str], users: DataFrame) -> DataFrame:
    facts = message_facts(messages, blocked).filter(F.col("user").isNotNull())
    agg = facts.groupBy("workspace", "user").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("channel_id").alias("channels"),
        F.sum(F.size("mentions")).cast("bigint").alias("mentions_made"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    out = agg.join(_directory_flags(users, "user"), ["workspace", "user"], "left")
    return out.select("workspace", "user", "messages", "channels", "mentions_made",
                      "first_seen", "last_seen",
                      F.coalesce("known", F.lit(False)).alias("known"), "deleted", "is_bot")


def bot_activity(messages: DataFrame) -> DataFrame:
    bot_id = M.bot_id_str()
    atts = F.size(J.array_at(F.col("msg"), "$.attachments"))
    rows = messages.filter(M.is_message() & F.coalesce(bot_id != "", F.lit(False))).select(
        "workspace", "channel_id", bot_id.alias("bot_id"),
        M.subtype_is("bot_message").alias("is_bot_subtype"),
        F.coalesce(atts > 0, F.lit(False)).alias("has_atts"),
        M.event_time().alias("event_time"))
    return rows.groupBy("workspace", "bot_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("is_bot_subtype").cast("bigint")).alias("bot_subtype"),
        F.sum(F.col("has_atts").cast("bigint")).alias("with_attachments"),
        F.countDistinct("channel_id").alias("channels"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))


def channel_daily_activity(messages: DataFrame, blocked: list[str]) -> DataFrame:
    facts = message_facts(messages, blocked).filter(F.col("event_time").isNotNull())
    return facts.groupBy("workspace", "channel_id", utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("user").alias("authors"),
        F.sum(F.size("mentions")).cast("bigint").alias("mentions"))


def channel_engagement(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """History activity of each current channel against its member list."""
    facts = message_facts(messages)
    stats = facts.groupBy("workspace", "channel_id").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("user").alias("authors"))
    authors = facts.filter(F.col("user").isNotNull()).select(
        "workspace", "channel_id", "user").distinct()
    members = channels.select("workspace", F.col("id").alias("channel_id"),
                              F.explode("members").alias("user")).distinct()
    outside = (authors.join(members, ["workspace", "channel_id", "user"], "left_anti")
               .groupBy("workspace", "channel_id").agg(F.count(F.lit(1)).alias("outside_authors")))
    base = channels.select("workspace", F.col("id").alias("channel_id"), "num_members",
                           "member_count", "is_archived")
    out = (base.join(stats, ["workspace", "channel_id"], "left")
           .join(outside, ["workspace", "channel_id"], "left"))
    return out.select(
        "workspace", "channel_id",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"),
        "num_members", "member_count",
        F.coalesce("outside_authors", F.lit(0)).cast("bigint").alias("outside_authors"),
        "is_archived")


def silent_channels(history_pages: DataFrame, channels: DataFrame) -> DataFrame:
    """Current channels with no landed history row at all."""
    landed = history_pages.select("workspace", "channel_id").distinct()
    base = channels.select("workspace", F.col("id").alias("channel_id"), "name",
                           "is_archived", "created")
    return base.join(landed, ["workspace", "channel_id"], "left_anti")


def user_sessions(messages: DataFrame, gap_seconds: int = 1800,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Split each user's posts into sessions separated by idle gaps > ``gap_seconds``.

    Sessions are found inside fixed time buckets first (a window per user and
    bucket, so a hot user is spread over many tasks), then stitched across
    bucket edges using a one-row-per-bucket summary.
    """
    gap = gap_seconds * 1_000_000
    facts = (message_facts(messages)
             .filter(F.col("user").isNotNull() & F.col("event_time").isNotNull())
             .select("workspace", "user", "channel_id",
                     F.unix_micros("event_time").alias("t")))
    facts = facts.withColumn("b", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy("workspace", "user", "b").orderBy("t")
    prev = F.lag("t").over(in_bucket)
    facts = facts.withColumn("new_seg", prev.isNull() | (F.col("t") - prev > gap))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    facts = facts.withColumn(
        "seg_start", F.last(F.when(F.col("new_seg"), F.col("t")), ignorenulls=True).over(running))
    # One row per (user, bucket): its first and last time and last segment start.
    buckets = facts.groupBy("workspace", "user", "b").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"),
        F.max("seg_start").alias("last_seg"),
        F.sum(F.col("new_seg").cast("int")).alias("segs"))
    order = Window.partitionBy("workspace", "user").orderBy("b")
    prev_last = F.lag("last_t").over(order)
    buckets = buckets.withColumn(
        "continues", F.coalesce(F.col("first_t") - prev_last <= gap, F.lit(False)))
    # The session open at the end of a bucket started at the last segment of
    # the nearest bucket that does not simply continue one open session.
    resets = ~(F.col("continues") & (F.col("segs") == 1))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.withColumn(
        "open_start", F.last(F.when(resets, F.col("last_seg")), ignorenulls=True).over(upto))
    buckets = buckets.withColumn(
        "head", F.when(F.col("continues"), F.lag("open_start").over(order))
        .otherwise(F.col("first_t")))
    tagged = facts.join(buckets.select("workspace", "user", "b", "first_t", "head"),
                        ["workspace", "user", "b"])
    start = F.when(F.col("seg_start") == F.col("first_t"), F.col("head")).otherwise(F.col("seg_start"))
    sessions = tagged.groupBy("workspace", "user", start.alias("s")).agg(
        F.max("t").alias("e"), F.count(F.lit(1)).alias("messages"),
        F.countDistinct("channel_id").alias("channels"))
    return sessions.select(
        "workspace", "user", F.timestamp_micros("s").alias("session_start"),
        F.timestamp_micros("e").alias("session_end"), "messages", "channels")


def reaction_usage(messages: DataFrame, emoji: DataFrame) -> DataFrame:
    from chatframes.operators.messages import comment_reactions, message_reactions
    rows = message_reactions(messages).unionByName(comment_reactions(messages))
    rows = rows.filter(F.col("name") != "")
    agg = rows.groupBy("workspace", "name").agg(
        F.count(F.lit(1)).alias("uses"),
        F.sum(F.size("users")).cast("bigint").alias("reacting_users"),
        F.countDistinct(*K).alias("messages"))
    custom = emoji.select("workspace", "name", F.lit(True).alias("custom")).distinct()
    return agg.join(custom, ["workspace", "name"], "left").select(
        "workspace", "name", "uses", "reacting_users", "messages",
        F.coalesce("custom", F.lit(False)).alias("custom"))


def top_reacted_messages(messages: DataFrame, k: int = 5) -> DataFrame:
    total = F.aggregate(M.reaction_list(), F.lit(0).cast("bigint"),
                        lambda acc, r: acc + F.size(r["users"]))
    rows = messages.filter(M.is_message()).select(
        *K, F.coalesce(M.ts_str(), F.lit(M.MISSING_TS)).alias("ts"),
        F.coalesce(total, F.lit(0).cast("bigint")).alias("reacting_users"))
    rows = rows.filter(F.col("reacting_users") > 0)
    top = top_k_with_ties(rows, ["workspace", "channel_id"], "reacting_users", k, K)
    return top.select(*K, "ts", "reacting_users", "rank")


def thread_reply_stats(messages: DataFrame) -> DataFrame:
    replies = M.reply_list()
    users = F.filter(F.transform(replies, lambda r: r["user"]), lambda u: u != "")
    rows = messages.filter(M.is_message() & F.coalesce(F.size(replies) > 0, F.lit(False)))
    declared = J.int_at(F.col("msg"), "$.reply_count")
    listed = F.size(replies).cast("int")
    return rows.select(
        *K, F.coalesce(M.ts_str(), F.lit(M.MISSING_TS)).alias("ts"),
        listed.alias("listed"), declared.alias("declared"),
        F.size(F.array_distinct(users)).cast("int").alias("repliers"),
        F.coalesce(declared != listed, F.lit(False)).alias("mismatch"))


def file_activity(messages: DataFrame) -> DataFrame:
    fid = J.string_at(F.col("msg"), "$.file.id")
    rows = messages.filter(
        M.is_message() & F.coalesce(M.subtype_str().isin("file_share", "file_comment"), F.lit(False))
        & fid.isNotNull()
    ).select("workspace", "channel_id", fid.alias("file_id"),
             M.subtype_is("file_share").alias("is_share"), M.event_time().alias("event_time"))
    agg = rows.groupBy("workspace", "file_id").agg(
        F.sum(F.col("is_share").cast("bigint")).alias("shares"),
        F.sum((~F.col("is_share")).cast("bigint")).alias("comments"),
        F.countDistinct("channel_id").alias("channels"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"))
    return agg.withColumn("orphan", F.col("shares") == 0)


def duplicate_ts_messages(messages: DataFrame) -> DataFrame:
    """Channel timestamps held by two or more messages.

    Documents are compared by a digest of their canonical JSON text (the
    variant form sorts keys and normalises numbers), so only 32 bytes per
    message are shuffled.
    """
    ts = M.ts_str()
    rows = messages.filter(ts.isNotNull()).select(
        "workspace", "channel_id", ts.alias("ts"),
        F.sha2(J.json_text(F.col("msg")), 256).alias("digest"),
        F.coalesce(M.subtype_str(), F.lit(M.MISSING_SUBTYPE)).alias("subtype"))
    agg = rows.groupBy("workspace", "channel_id", "ts").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("digest").alias("distinct_docs"),
        F.sort_array(F.collect_set("subtype")).alias("subtypes"))
    return agg.filter(F.col("messages") >= 2)


# ---------------------------------------------------------------- mentions

def top_mentioned_per_channel(messages: DataFrame, blocked: list[str], k: int = 3) -> DataFrame:
    counts = (mention_rows(messages, blocked)
              .groupBy("workspace", "channel_id", "mentioned")
              .agg(F.count(F.lit(1)).alias("mentions")))
    top = top_k_with_ties(counts, ["workspace", "channel_id"], "mentions", k,
                          ["workspace", "channel_id", "mentioned"])
    return top.select("workspace", "channel_id", "mentioned", "mentions", "rank")


def mentions_by_user(messages: DataFrame, blocked: list[str], users: DataFrame) -> DataFrame:
    agg = mention_rows(messages, blocked).groupBy("workspace", "mentioned").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("channel_id").alias("channels"),
        F.countDistinct("user").alias("authors"))
    out = agg.join(_directory_flags(users, "mentioned"), ["workspace", "mentioned"], "left")
    return out.select("workspace", "mentioned", "mentions", "channels", "authors",
                      F.coalesce("known", F.lit(False)).alias("known"),
                      "real_name", "deleted", "is_bot")


def mention_edges(messages: DataFrame, blocked: list[str]) -> DataFrame:
    rows = mention_rows(messages, blocked).filter(F.col("user").isNotNull())
    return rows.groupBy("workspace", F.col("user").alias("author"), "mentioned").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("channel_id").alias("channels"))


def unknown_mentions(messages: DataFrame, blocked: list[str], known_ids: DataFrame) -> DataFrame:
    known = known_ids.select("workspace", F.col("id").alias("mentioned"))
    # Counted first, so that a popular user takes one row to the join.
    totals = mention_rows(messages, blocked).groupBy("workspace", "mentioned").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    return totals.join(known, ["workspace", "mentioned"], "left_anti")


def workspace_summary(workspaces: DataFrame, team: DataFrame, users: DataFrame,
                      channels: DataFrame, messages: DataFrame, blocked: list[str],
                      emoji: DataFrame) -> DataFrame:
    """One overview row per workspace; every count is 0 rather than null."""
    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    u = users.groupBy("workspace").agg(
        count_if(~F.col("is_bot") & ~F.col("deleted")).alias("people"),
        count_if(F.col("is_bot")).alias("bots"),
        count_if(F.col("deleted")).alias("deleted"))
    c = channels.groupBy("workspace").agg(
        F.count(F.lit(1)).alias("channels"), count_if(F.col("is_archived")).alias("archived"))
    h = messages.select("workspace", "channel_id", M.is_message().alias("m"),
                        F.when(M.is_message(), F.size(all_mentions_col(blocked))).alias("n"))
    h = h.groupBy("workspace").agg(
        F.countDistinct("channel_id").alias("history_channels"),
        count_if(F.col("m")).alias("messages"),
        F.sum("n").cast("bigint").alias("mentions"))
    e = emoji.groupBy("workspace").agg(F.count(F.lit(1)).alias("emoji"))
    t = team.select("workspace", F.col("name").alias("team_name"), F.col("error").alias("team_error"))
    out = workspaces
    for part in (t, u, c, h, e):
        out = out.join(part, "workspace", "left")
    counts = ["people", "bots", "deleted", "channels", "archived", "history_channels",
              "messages", "mentions", "emoji"]
    return out.select("workspace", "team_name", "team_error",
                      *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in counts])


# ---------------------------------------------------------------- approximate

def approx_channel_authors(messages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct authors per channel from an HLL sketch (exact for small channels).

    With lg_k = 14 the relative standard error is about 0.8%; sketches merge
    map-side, so a huge channel costs one small sketch per task.
    """
    facts = message_facts(messages).filter(F.col("user").isNotNull())
    agg = facts.groupBy("workspace", "channel_id").agg(
        F.hll_sketch_agg("user", lg_k).alias("sk"), F.count(F.lit(1)).alias("messages"))
    return agg.select("workspace", "channel_id",
                      F.hll_sketch_estimate("sk").cast("double").alias("authors_estimate"),
                      "messages")


def approx_text_length_quantiles(messages: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, p90 and p99 of text length (code points) per workspace.

    ``percentile_approx`` keeps a mergeable summary with rank error about
    1/accuracy.
    """
    text = M.text_str()
    rows = messages.filter(M.is_message() & text.isNotNull()).select(
        "workspace", F.length(text).alias("n"))
    agg = rows.groupBy("workspace").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("workspace", "messages",
                      F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"),
                      F.col("q")[2].cast("int").alias("p99"))


def heavy_mentioned_users(messages: DataFrame, blocked: list[str],
                          threshold: float = 0.001) -> DataFrame:
    """(workspace, mentioned) pairs holding at least ``threshold`` of all mentions.

    Counts are exact (partial aggregation keeps the shuffle to one row per
    pair and task); the total is a scalar subquery, so no row is joined to
    every other.
    """
    counts = mention_rows(messages, blocked).groupBy("workspace", "mentioned").agg(
        F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    share = F.col("n") / total
    return counts.select("workspace", "mentioned", share.cast("double").alias("share_estimate")) \
        .filter(F.col("share_estimate") >= threshold)


def hourly_messages(messages: DataFrame) -> DataFrame:
    """Messages and distinct authors per channel and UTC hour of message time."""
    from chatframes.functions.times import utc_hour
    facts = message_facts(messages).filter(F.col("event_time").isNotNull())
    return facts.groupBy("workspace", "channel_id", utc_hour(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("user").alias("authors"))


def reply_latency(messages: DataFrame) -> DataFrame:
    """Per thread parent: seconds from the parent to its first and last listed reply.

    Reply times come from the reply references embedded in the parent; a
    reply whose ts is not a decimal-seconds string is ignored.
    """
    from chatframes.functions.times import ts_to_timestamp
    replies = M.reply_list()
    parent = M.event_time()
    rows = messages.filter(M.is_message() & F.coalesce(F.size(replies) > 0, F.lit(False)))
    times = F.filter(F.transform(replies, lambda r: ts_to_timestamp(r["ts"])),
                     lambda t: t.isNotNull())
    out = rows.select(*K, F.coalesce(M.ts_str(), F.lit(M.MISSING_TS)).alias("ts"),
                      parent.alias("parent_time"), times.alias("times"))
    first = F.array_min("times")
    last = F.array_max("times")

    def seconds(t):
        return ((F.unix_micros(t) - F.unix_micros("parent_time")) / F.lit(1_000_000)).cast("double")

    return out.select(*K, "ts", F.size("times").cast("int").alias("timed_replies"),
                      F.when(F.size("times") > 0, seconds(first)).alias("first_reply_s"),
                      F.when(F.size("times") > 0, seconds(last)).alias("last_reply_s"))


# An emoji written in text: a colon, a name of letters, digits, '_', '+' or
# '-', and a colon.
EMOJI_IN_TEXT_PATTERN = r":([A-Za-z0-9_+\-]+):"


def custom_emoji_in_text(messages: DataFrame, emoji: DataFrame) -> DataFrame:
    """Per workspace custom emoji: how often it is written as :name: in
    message text, in how many messages, and how often it is used as a
    reaction."""
    from chatframes.operators.messages import comment_reactions, message_reactions
    text = M.text_str()
    names = F.coalesce(F.regexp_extract_all(text, F.lit(EMOJI_IN_TEXT_PATTERN), 1),
                       F.array().cast("array<string>"))
    # Uses are counted within each message and then in all, before any join, so
    # that a popular emoji takes one row to it.
    found = messages.filter(M.is_message()).select("workspace", names.alias("names"))
    used = found.select("workspace", "names", F.explode(F.array_distinct("names")).alias("name")).select(
        "workspace", "name", F.size(F.filter("names", lambda n: n == F.col("name"))).alias("uses"))
    custom = emoji.select("workspace", "name").distinct()
    in_text = used.groupBy("workspace", "name").agg(
        F.sum("uses").alias("text_uses"), F.count(F.lit(1)).alias("messages"))
    reactions = (message_reactions(messages).unionByName(comment_reactions(messages))
                 .groupBy("workspace", "name").agg(F.count(F.lit(1)).alias("reaction_uses")))
    out = custom.join(in_text, ["workspace", "name"], "left").join(reactions, ["workspace", "name"], "left")
    return out.select("workspace", "name",
                      F.coalesce("text_uses", F.lit(0)).cast("bigint").alias("text_uses"),
                      F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                      F.coalesce("reaction_uses", F.lit(0)).cast("bigint").alias("reaction_uses"))
