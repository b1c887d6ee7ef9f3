"""User and channel directories decoded from listing pages.

Listings are paged; every page is decoded on its own and a record that does
not decode is reported with its first failing field.  The upserts keep one
current record per (workspace, id), choosing the record from the most
recently fetched page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframes.functions import json_fields as J
from chatframes.operators.messages import K
from chatframes.operators.pages import accepted_page_rows
from chatframes.operators.records import (
    apply_on_error, explode_objects, first_failure, latest_per_key)

PAGE_KEYS = ["workspace", "page_no", "page_id", "fetched_at"]

USER_PROFILE_FIELDS = ["first_name", "real_name", "last_name", "display_name", "email",
                       "status_text", "status_emoji", "title", "skype", "phone", "image_72"]
USER_COLUMNS = ["id", "team_id", "name", "deleted", "is_bot", "is_admin", "is_owner",
                "is_primary_owner", "bot_id", "user", "first_name", "real_name",
                "last_name", "display_name", "email", "status_text", "status_emoji",
                "title", "skype", "phone", "image_72"]


def _parsed_docs(pages: DataFrame, source: str, accepted: bool = False) -> DataFrame:
    """Parsed bodies of the accepted pages; ``accepted`` tells that only those are given."""
    rows = pages if accepted else accepted_page_rows(pages.filter(F.col("source") == source))
    return J.with_doc(rows).select(*PAGE_KEYS, "doc", "parsed")


# ---------------------------------------------------------------- users

def user_page_check() -> Column:
    doc = F.col("doc")
    return first_failure([
        ("ok", J.is_bool(doc, "$.ok")),
        ("members", J.is_array(doc, "$.members")),
        ("cache_ts", J.is_int(doc, "$.cache_ts")),
    ])


def user_records(pages: DataFrame, accepted: bool = False) -> DataFrame:
    """Every member object of every usable user page, with ``error`` set
    to the first failing field (null for a valid record)."""
    docs = _parsed_docs(pages, "user_pages", accepted)
    usable = F.col("parsed") & user_page_check().isNull()
    recs = explode_objects(docs, F.when(usable, J.array_at(F.col("doc"), "$.members")), PAGE_KEYS)
    optional_bool = [(f, J.optional_ok(F.col("rec"), f"$.{f}", J.is_bool(F.col("rec"), f"$.{f}")))
                     for f in ("is_admin", "is_owner", "is_primary_owner")]
    optional_top = [(f, J.optional_ok(F.col("rec"), f"$.{f}", J.is_string(F.col("rec"), f"$.{f}")))
                    for f in ("bot_id", "user")]
    profile_ok = [("profile", J.optional_ok(F.col("rec"), "$.profile", J.is_object(F.col("rec"), "$.profile")))]
    profile_fields = [(f"profile.{f}", J.optional_ok(F.col("rec"), f"$.profile.{f}",
                                                     J.is_string(F.col("rec"), f"$.profile.{f}")))
                      for f in USER_PROFILE_FIELDS]
    checks = ([(f, J.is_string(F.col("rec"), f"$.{f}")) for f in ("id", "team_id", "name")]
              + [(f, J.is_bool(F.col("rec"), f"$.{f}")) for f in ("deleted", "is_bot")]
              + optional_bool + optional_top + profile_ok + profile_fields)
    return recs.select(
        *PAGE_KEYS, "pos",
        J.string_at(F.col("rec"), "$.id").alias("id"),
        J.string_at(F.col("rec"), "$.team_id").alias("team_id"),
        J.string_at(F.col("rec"), "$.name").alias("name"),
        J.bool_at(F.col("rec"), "$.deleted").alias("deleted"),
        J.bool_at(F.col("rec"), "$.is_bot").alias("is_bot"),
        *[F.coalesce(J.bool_at(F.col("rec"), f"$.{f}"), F.lit(False)).alias(f)
          for f in ("is_admin", "is_owner", "is_primary_owner")],
        J.string_at(F.col("rec"), "$.profile.bot_id").alias("profile_bot_id"),
        *[J.string_or(F.col("rec"), f"$.{f}", "").alias(f) for f in ("bot_id", "user")],
        *[J.string_or(F.col("rec"), f"$.profile.{f}", "").alias(f) for f in USER_PROFILE_FIELDS],
        first_failure(checks).alias("error"))


def user_directory_load(pages: DataFrame, on_error: str = "drop_record") -> DataFrame:
    """Typed user records; deleted users and bots stay."""
    recs = apply_on_error(user_records(pages), ["workspace", "page_id"], on_error)
    cols = ["workspace", "page_no", "pos", *USER_COLUMNS]
    return recs.select(*cols, "error") if on_error == "flag" else recs.select(*cols)


def user_directory_rejects(pages: DataFrame) -> DataFrame:
    """Quarantine: rejected pages and invalid records with the failing field."""
    docs = _parsed_docs(pages, "user_pages")
    bad_pages = docs.select(
        "workspace", "page_no", "page_id", F.lit(None).cast("int").alias("pos"),
        F.when(~F.col("parsed"), F.lit("body")).otherwise(user_page_check()).alias("error")
    ).filter(F.col("error").isNotNull())
    bad_recs = user_records(pages).filter(F.col("error").isNotNull()).select(
        "workspace", "page_no", "page_id", "pos", "error")
    return bad_pages.unionByName(bad_recs)


# The current record of an id is the last one of the page fetched last.
RECORD_KEY, RECORD_ORDER = ["workspace", "id"], ["fetched_at", "page_no", "pos"]


def valid_users(pages: DataFrame, accepted: bool = False) -> DataFrame:
    return user_records(pages, accepted).filter(F.col("error").isNull()).drop("error")


def current_users(pages: DataFrame) -> DataFrame:
    """One current record per (workspace, id) with its page ordering columns."""
    return latest_per_key(valid_users(pages), RECORD_KEY, RECORD_ORDER)


def bot_directory_join(bot_messages: DataFrame, pages: DataFrame) -> DataFrame:
    """Bot messages with the bot user behind them, matched by the bot id of the user's profile.

    Of several bot users with one bot id, the one listed last counts. There are few
    of them for each workspace, so only narrow rows of both sides meet.
    """
    bots = latest_per_key(
        valid_users(pages).filter(F.col("is_bot") & (F.col("profile_bot_id") != "")).select(
            "workspace", F.col("profile_bot_id").alias("bot_id"), *RECORD_ORDER,
            F.struct(F.col("id").alias("bot_user_id"), F.col("name").alias("bot_name"), "real_name", "deleted").alias("bot")),
        ["workspace", "bot_id"], RECORD_ORDER).select("workspace", "bot_id", "bot")
    return bot_messages.select(*K, "ts", "username", "bot_id").join(bots, ["workspace", "bot_id"], "left").select(
        *K, "ts", "username", "bot_id", F.col("bot").isNotNull().alias("known"), "bot.*")


def user_directory_upsert(pages: DataFrame) -> DataFrame:
    return current_users(pages).select(
        "workspace", "id", "team_id", "name", "real_name", "display_name", "email",
        "deleted", "is_bot", "is_admin", "page_id")


# ---------------------------------------------------------------- channels

CHANNEL_BOOLS = ["is_channel", "is_archived", "is_general", "is_shared",
                 "is_org_shared", "is_member", "is_private", "is_mpim"]


def _string_array_ok(path: str) -> Column:
    return F.coalesce(J.all_strings(J.array_at(F.col("rec"), path)), F.lit(False))


def _topic_checks(name: str) -> list[tuple[str, Column]]:
    return [
        (name, J.is_object(F.col("rec"), f"$.{name}")),
        (f"{name}.value", J.is_string(F.col("rec"), f"$.{name}.value")),
        (f"{name}.creator", J.is_string(F.col("rec"), f"$.{name}.creator")),
        (f"{name}.last_set", J.is_int(F.col("rec"), f"$.{name}.last_set")),
    ]


def channel_records(pages: DataFrame, accepted: bool = False) -> DataFrame:
    """Every channel object of every parsed channel page, with ``error``."""
    docs = _parsed_docs(pages, "channel_pages", accepted)
    recs = explode_objects(docs, J.array_at(F.col("doc"), "$.channels"), PAGE_KEYS)
    checks = ([(f, J.is_string(F.col("rec"), f"$.{f}")) for f in ("id", "name", "name_normalized", "creator")]
              + [(f, J.is_int(F.col("rec"), f"$.{f}")) for f in ("created", "num_members")]
              + [(f, J.is_bool(F.col("rec"), f"$.{f}")) for f in CHANNEL_BOOLS]
              + [("members", _string_array_ok("$.members")),
                 ("previous_names", _string_array_ok("$.previous_names"))]
              + _topic_checks("topic") + _topic_checks("purpose"))
    return recs.select(
        *PAGE_KEYS, "pos",
        *[J.string_at(F.col("rec"), f"$.{f}").alias(f) for f in ("id", "name", "name_normalized", "creator")],
        *[J.int_at(F.col("rec"), f"$.{f}").alias(f) for f in ("created", "num_members")],
        *[J.bool_at(F.col("rec"), f"$.{f}").alias(f) for f in CHANNEL_BOOLS],
        J.strings_of(J.array_at(F.col("rec"), "$.members")).alias("members"),
        J.strings_of(J.array_at(F.col("rec"), "$.previous_names")).alias("previous_names"),
        J.string_at(F.col("rec"), "$.topic.value").alias("topic"),
        J.string_at(F.col("rec"), "$.purpose.value").alias("purpose"),
        *[F.struct(J.string_at(F.col("rec"), f"$.{f}.value").alias("value"), J.string_at(F.col("rec"), f"$.{f}.creator").alias("creator"),
                   J.int_at(F.col("rec"), f"$.{f}.last_set").alias("last_set")).alias(f"{f}_record") for f in ("topic", "purpose")],
        first_failure(checks).alias("error"))


CHANNEL_LOAD_COLUMNS = ["workspace", "page_no", "pos", "id", "name", "name_normalized",
                        "creator", "created", "num_members", "member_count", "is_archived",
                        "is_private", "is_general", "topic", "purpose", "previous_names"]


def channel_directory_load(pages: DataFrame, on_error: str = "drop_record") -> DataFrame:
    """Typed channel records; archived channels stay, member counts are copied."""
    recs = apply_on_error(channel_records(pages), ["workspace", "page_id"], on_error)
    recs = recs.withColumn("member_count", F.size("members").cast("int"))
    cols = CHANNEL_LOAD_COLUMNS + (["error"] if on_error == "flag" else [])
    return recs.select(*cols)


def channel_directory_rejects(pages: DataFrame) -> DataFrame:
    return channel_records(pages).filter(F.col("error").isNotNull()).select(
        "workspace", "page_no", "page_id", "pos", "error")


def valid_channels(pages: DataFrame, accepted: bool = False) -> DataFrame:
    return (channel_records(pages, accepted).filter(F.col("error").isNull()).drop("error")
            .withColumn("member_count", F.size("members").cast("int")))


def current_channels(pages: DataFrame) -> DataFrame:
    return latest_per_key(valid_channels(pages), RECORD_KEY, RECORD_ORDER)


def channel_directory_upsert(pages: DataFrame) -> DataFrame:
    return current_channels(pages).select(
        "workspace", "id", "name", "created", "num_members", "member_count",
        "is_archived", "is_private", "page_id")


def channel_members(pages: DataFrame) -> DataFrame:
    """Membership edges of current channels, marked with directory knowledge."""
    edges = (current_channels(pages)
             .select("workspace", F.col("id").alias("channel_id"),
                     F.explode("members").alias("user_id"))
             .distinct())
    users = current_users(pages).select(
        "workspace", F.col("id").alias("user_id"), "deleted", "is_bot",
        F.lit(True).alias("known"))
    return edges.join(users, ["workspace", "user_id"], "left").select(
        "workspace", "channel_id", "user_id",
        F.coalesce("known", F.lit(False)).alias("known"), "deleted", "is_bot")


def known_user_ids(pages: DataFrame) -> DataFrame:
    """Every members[].id string on accepted parsed user pages, decoded or not."""
    docs = _parsed_docs(pages, "user_pages")
    recs = explode_objects(docs, J.array_at(F.col("doc"), "$.members"), PAGE_KEYS)
    return (recs.select("workspace", J.string_at(F.col("rec"), "$.id").alias("id"))
            .filter(F.col("id").isNotNull()).distinct())


def channel_renames(pages: DataFrame) -> DataFrame:
    """Current channels that had other names, one row per earlier name in order."""
    return (current_channels(pages)
            .select("workspace", F.col("id").alias("channel_id"), "name",
                    F.posexplode("previous_names").alias("name_pos", "previous_name")))
