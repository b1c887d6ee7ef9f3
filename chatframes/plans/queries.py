"""One function per job, each of the form ``(spark, data_dir) -> DataFrame``.

These wire the readers in ``chatframes.sources`` to the operators in
``chatframes.operators``.  Nothing is collected except the blocked subtype
list, which is configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframes.functions.times import iso_utc
from chatframes.operators import activity as A
from chatframes.operators import directory as D
from chatframes.operators import export as X
from chatframes.operators import graph as G
from chatframes.operators import groups as GR
from chatframes.operators import influence as I
from chatframes.operators import legacy as L
from chatframes.operators import mentions as MN
from chatframes.operators import messages as M
from chatframes.operators import nested as N
from chatframes.operators import pages as P
from chatframes.operators import sieve as S
from chatframes.operators import team as T
from chatframes.operators import threads as TH
from chatframes.operators import timeline as TL
from chatframes.operators import transcripts as TR
from chatframes.session import configure
from chatframes.sources import fetch as FX
from chatframes.sources import landed


# ---------------------------------------------------------------- inputs

def pages(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    configure(spark)
    return landed.read_pages(spark, data_dir, sources or None)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History messages (K, page_id, fetched_at, msg VARIANT)."""
    return M.history_messages(pages(spark, data_dir, "history_pages"))


def blocked(spark: SparkSession, data_dir: str) -> list[str]:
    """The configured blocked subtypes: trimmed, de-duplicated, case kept."""
    table = landed.read_blocked_subtypes(
        spark, landed.table_path(data_dir, "blocked_subtypes"))
    return landed.blocked_set(table)


def reply_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return landed.read_reply_pages(spark, landed.table_path(data_dir, "reply_pages"))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.current_users(pages(spark, data_dir, "user_pages"))


def _channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.current_channels(pages(spark, data_dir, "channel_pages"))


def _emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.workspace_emoji(pages(spark, data_dir, "emoji_pages"))


# ---------------------------------------------------------------- pages

def accepted_pages(spark, data_dir):
    return P.accepted_pages(pages(spark, data_dir))


def page_envelopes(spark, data_dir):
    return P.page_envelopes(pages(spark, data_dir))


def pull_outcomes(spark, data_dir):
    return P.pull_outcomes(pages(spark, data_dir))


def combine_pages(spark, data_dir):
    return P.combined_places(pages(spark, data_dir, *P.PAYLOADS))


def fetch_restart(spark, data_dir):
    """The request at which each interrupted pull resumes; ``fetch.fetch_pages`` takes these rows."""
    return FX.resume_targets(pages(spark, data_dir))


def relanded_pages(spark, data_dir):
    return P.relanded_pages(pages(spark, data_dir))


def error_pages_report(spark, data_dir):
    return P.error_pages_report(pages(spark, data_dir))


def read_landed_pages(spark, data_dir):
    configure(spark)
    return landed.read_landed_pages(spark, landed.table_path(data_dir, "history_pages"))


def history_messages(spark, data_dir):
    return M.history_messages_text(history(spark, data_dir))


# ---------------------------------------------------------------- messages

def message_fields(spark, data_dir):
    return M.message_fields(history(spark, data_dir))


def message_flags(spark, data_dir):
    return M.message_flags(history(spark, data_dir))


def message_files(spark, data_dir):
    return M.message_files(history(spark, data_dir))


def initial_comments(spark, data_dir):
    return M.initial_comments(history(spark, data_dir))


def message_reactions(spark, data_dir):
    return M.message_reactions(history(spark, data_dir))


def comment_reactions(spark, data_dir):
    return M.comment_reactions(history(spark, data_dir))


def message_replies(spark, data_dir):
    return M.message_replies(history(spark, data_dir))


def message_attachments(spark, data_dir):
    return M.message_attachments(history(spark, data_dir))


def inject_json_key(spark, data_dir):
    """Stamp every message document with the landing time of its page."""
    msgs = history(spark, data_dir)
    out = M.inject_json_key(msgs, "msg", "page_fetched_at", iso_utc(F.col("fetched_at")))
    return out.select(*M.K, F.to_json("msg").alias("msg"))


def thread_reply_messages(spark, data_dir):
    return TH.thread_reply_messages(reply_pages(spark, data_dir), blocked(spark, data_dir))


def thread_reply_gaps(spark, data_dir):
    """Threads to fetch, or to fetch again: their listed replies against the landed ones."""
    return TH.thread_reply_gaps(history(spark, data_dir), reply_pages(spark, data_dir))


def group_mention_members(spark, data_dir):
    return GR.group_mention_members(history(spark, data_dir), reply_pages(spark, data_dir),
                                    pages(spark, data_dir, "group_pages"), blocked(spark, data_dir))


def bot_directory_join(spark, data_dir):
    return D.bot_directory_join(bot_messages(spark, data_dir), pages(spark, data_dir, "user_pages"))


def channel_transcripts(spark, data_dir):
    return TR.channel_transcripts(history(spark, data_dir), _users(spark, data_dir))


# ---------------------------------------------------------------- mentions

def mention_eligible(spark, data_dir):
    return MN.mention_eligible(history(spark, data_dir), blocked(spark, data_dir))


def extract_mentions(spark, data_dir):
    return MN.message_mentions(history(spark, data_dir))


def text_mentions(spark, data_dir):
    return MN.text_mentions(history(spark, data_dir), blocked(spark, data_dir))


def share_mentions(spark, data_dir):
    return MN.share_mentions(history(spark, data_dir), blocked(spark, data_dir))


def comment_mentions(spark, data_dir):
    return MN.comment_mentions(history(spark, data_dir), blocked(spark, data_dir))


def all_mentions(spark, data_dir):
    return MN.all_mentions(history(spark, data_dir), blocked(spark, data_dir))


# ---------------------------------------------------------------- sieve

def bot_messages(spark, data_dir):
    return S.bot_messages(history(spark, data_dir), blocked(spark, data_dir))


def user_attachment_messages(spark, data_dir):
    return S.user_attachment_messages(history(spark, data_dir), blocked(spark, data_dir))


def file_comment_messages(spark, data_dir):
    return S.file_comment_messages(history(spark, data_dir), blocked(spark, data_dir))


def other_messages(spark, data_dir):
    return S.other_messages(history(spark, data_dir), blocked(spark, data_dir))


def share_comments(spark, data_dir):
    return S.share_comments(history(spark, data_dir), "channel")


def share_comments_page_scope(spark, data_dir):
    return S.share_comments(history(spark, data_dir), "page")


def file_share_messages(spark, data_dir):
    return S.file_share_messages(history(spark, data_dir), blocked(spark, data_dir), "channel")


def file_share_messages_page_scope(spark, data_dir):
    return S.file_share_messages(history(spark, data_dir), blocked(spark, data_dir), "page")


def conversation_sieve(spark, data_dir):
    """Long form of the sieve (the bucket tables are written by
    :func:`chatframes.plans.outputs.write_conversation_sieve`)."""
    return S.sieve_long(history(spark, data_dir), blocked(spark, data_dir))


def sieved_records(spark, data_dir):
    """Complete nested records as JSON (the typed tables are written by
    :func:`chatframes.plans.outputs.write_sieved_records`)."""
    return N.sieved_records(history(spark, data_dir), blocked(spark, data_dir))


def sieve_bucket_counts(spark, data_dir):
    return S.sieve_bucket_counts(history(spark, data_dir), blocked(spark, data_dir))


# ---------------------------------------------------------------- legacy

def legacy_history_load(spark, data_dir):
    return L.legacy_history_load(pages(spark, data_dir, "legacy_pages"))


def legacy_attachments(spark, data_dir):
    return L.legacy_attachments(pages(spark, data_dir, "legacy_pages"))


def legacy_reactions(spark, data_dir):
    return L.legacy_reactions(pages(spark, data_dir, "legacy_pages"))


# ---------------------------------------------------------------- directory

def user_directory_load(spark, data_dir):
    return D.user_directory_load(pages(spark, data_dir, "user_pages"))


def user_directory_upsert(spark, data_dir):
    return D.user_directory_upsert(pages(spark, data_dir, "user_pages"))


def channel_directory_load(spark, data_dir):
    return D.channel_directory_load(pages(spark, data_dir, "channel_pages"))


def channel_directory_upsert(spark, data_dir):
    return D.channel_directory_upsert(pages(spark, data_dir, "channel_pages"))


def channel_renames(spark, data_dir):
    return D.channel_renames(pages(spark, data_dir, "channel_pages"))


def channel_members(spark, data_dir):
    return D.channel_members(pages(spark, data_dir, "channel_pages", "user_pages"))


# ---------------------------------------------------------------- team

def team_ids(spark, data_dir):
    return T.team_ids(pages(spark, data_dir, "team_pages"))


def workspace_emoji(spark, data_dir):
    return _emoji(spark, data_dir)


def team_details_load(spark, data_dir):
    return T.team_details_load(pages(spark, data_dir, "team_pages", "emoji_pages"))


def emoji_alias_resolution(spark, data_dir):
    return T.emoji_alias_resolution(_emoji(spark, data_dir))


# ---------------------------------------------------------------- exports

def export_files_json(spark, data_dir):
    return X.export_files_json(history(spark, data_dir))


def export_users_json(spark, data_dir):
    return X.export_users_json(pages(spark, data_dir, "user_pages"))


def export_channels_json(spark, data_dir):
    return X.export_channels_json(pages(spark, data_dir, "channel_pages"))


def export_nested_records_json(spark, data_dir):
    return N.nested_records_json(history(spark, data_dir), pages(spark, data_dir, "legacy_pages"))


def export_errors_json(spark, data_dir):
    return X.export_errors_json(pages(spark, data_dir))


# ---------------------------------------------------------------- activity

def user_activity(spark, data_dir):
    return A.user_activity(history(spark, data_dir), blocked(spark, data_dir),
                           _users(spark, data_dir))


def bot_activity(spark, data_dir):
    return A.bot_activity(history(spark, data_dir))


def channel_daily_activity(spark, data_dir):
    return A.channel_daily_activity(history(spark, data_dir), blocked(spark, data_dir))


def channel_engagement(spark, data_dir):
    return A.channel_engagement(history(spark, data_dir), _channels(spark, data_dir))


def silent_channels(spark, data_dir):
    return A.silent_channels(pages(spark, data_dir, "history_pages"), _channels(spark, data_dir))


def workspace_summary(spark, data_dir):
    every = pages(spark, data_dir).select("workspace").distinct()
    team = T.team_details_load(pages(spark, data_dir, "team_pages", "emoji_pages"))
    return A.workspace_summary(every, team, _users(spark, data_dir), _channels(spark, data_dir),
                               history(spark, data_dir), blocked(spark, data_dir),
                               _emoji(spark, data_dir))


def hourly_messages(spark, data_dir):
    """Messages and authors per channel and UTC hour (batch form of the hourly stream)."""
    return A.hourly_messages(history(spark, data_dir))


def fetch_health(spark, data_dir):
    """Landing health per workspace and hour (batch form of the health stream)."""
    return P.fetch_health(pages(spark, data_dir, "history_pages"))


def user_sessions(spark, data_dir):
    return A.user_sessions(history(spark, data_dir))


def reaction_usage(spark, data_dir):
    return A.reaction_usage(history(spark, data_dir), _emoji(spark, data_dir))


def custom_emoji_in_text(spark, data_dir):
    return A.custom_emoji_in_text(history(spark, data_dir), _emoji(spark, data_dir))


def top_reacted_messages(spark, data_dir):
    return A.top_reacted_messages(history(spark, data_dir))


def thread_reply_stats(spark, data_dir):
    return A.thread_reply_stats(history(spark, data_dir))


def reply_latency(spark, data_dir):
    return A.reply_latency(history(spark, data_dir))


def file_activity(spark, data_dir):
    return A.file_activity(history(spark, data_dir))


def duplicate_ts_messages(spark, data_dir):
    return A.duplicate_ts_messages(history(spark, data_dir))


def top_mentioned_per_channel(spark, data_dir):
    return A.top_mentioned_per_channel(history(spark, data_dir), blocked(spark, data_dir))


def mentions_by_user(spark, data_dir):
    return A.mentions_by_user(history(spark, data_dir), blocked(spark, data_dir),
                              _users(spark, data_dir))


def mention_edges(spark, data_dir):
    return A.mention_edges(history(spark, data_dir), blocked(spark, data_dir))


def unknown_mentions(spark, data_dir):
    known = D.known_user_ids(pages(spark, data_dir, "user_pages"))
    return A.unknown_mentions(history(spark, data_dir), blocked(spark, data_dir), known)


def mention_answers(spark, data_dir):
    return TL.mention_answers(history(spark, data_dir), reply_pages(spark, data_dir), blocked(spark, data_dir))


def channel_membership_periods(spark, data_dir):
    return TL.channel_membership_periods(history(spark, data_dir))


def mention_graph_components(spark, data_dir):
    return G.mention_graph_components(mention_edges(spark, data_dir))


def mention_influence(spark, data_dir):
    return I.mention_influence(mention_edges(spark, data_dir))


def approx_channel_authors(spark, data_dir):
    return A.approx_channel_authors(history(spark, data_dir))


def approx_text_length_quantiles(spark, data_dir):
    return A.approx_text_length_quantiles(history(spark, data_dir))


def heavy_mentioned_users(spark, data_dir):
    return A.heavy_mentioned_users(history(spark, data_dir), blocked(spark, data_dir))


# ---------------------------------------------------------------- stores

def message_store_rows(messages: DataFrame) -> DataFrame:
    """Store rows (with ordering columns) for history messages whose ts is a string."""
    msg = F.col("msg")
    author: Column = F.coalesce(M.user_str(), M.bot_id_str(), F.lit(""))
    return messages.filter(M.ts_str().isNotNull()).select(
        "workspace", "channel_id", M.ts_str().alias("ts"), author.alias("author"),
        F.coalesce(M.subtype_str(), F.lit(M.MISSING_SUBTYPE)).alias("subtype"),
        "page_id", F.to_json(msg).alias("msg"), "fetched_at", "page_no", "pos")


STORE_KEY = ["workspace", "channel_id", "ts", "author"]
STORE_ORDER = ["fetched_at", "page_no", "pos"]


def message_store_upsert(spark, data_dir):
    """Current message store: one row per (workspace, channel, ts, author)."""
    from chatframes.operators.records import latest_per_key
    rows = message_store_rows(history(spark, data_dir))
    return latest_per_key(rows, STORE_KEY, STORE_ORDER).select(
        *STORE_KEY, "subtype", "page_id", "msg")
