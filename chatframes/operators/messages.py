"""Message-level jobs over history pages.

``history_messages`` unnests the ``messages`` array of every accepted,
parsed history page into one row per JSON object, keyed by
K = (workspace, channel_id, page_no, pos).  Every other job here is a narrow
projection or an explode over that table, so none of them shuffles.

Absent or mistyped fields read as the stand-in strings below, which the
downstream consumers of these tables already expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframes.functions import json_fields as J
from chatframes.functions.times import ts_to_timestamp
from chatframes.operators.pages import accepted_page_rows

K = ["workspace", "channel_id", "page_no", "pos"]

# Stand-in values for absent or mistyped message and file fields.
MISSING_TYPE = "empty-message-type"
MISSING_SUBTYPE = "empty-message-subtype"
MISSING_TEXT = "empty-text"
MISSING_TS = "empty-timestamp"
MISSING_COMMENT_USER = "empty-file_user_comment"
MISSING_FILE_ID = "empty-file-id"
FILE_STRING_FIELDS = [
    # (output column, JSON key under file, stand-in)
    ("file_id", "id", MISSING_FILE_ID),
    ("name", "name", "empty-file-name"),
    ("title", "title", "empty-file-title"),
    ("filetype", "filetype", "empty-file-type"),
    ("url_private", "url_private", "empty-file-url_private"),
    ("mimetype", "mimetype", "empty-file-mimetype"),
    ("pretty_type", "pretty_type", "empty-file-pretty_type"),
    ("mode", "mode", "empty-file-mode"),
    ("external_type", "external_type", "empty-external_type"),
    ("permalink", "permalink", "empty-permalink"),
    ("thumb_1024", "thumb_1024", "empty-thumb_1024"),
]
FILE_THUMBS = ["thumb_360", "thumb_pdf", "thumb_video"]


def history_messages(history_pages: DataFrame, require_cursor: bool = False) -> DataFrame:
    """Unnest message objects from accepted, parsed history pages.

    Input is history pages in the unified page layout.  Output columns:
    K, page_id, fetched_at and ``msg`` (VARIANT).  ``pos`` counts every array
    element, so positions of non-object elements are skipped, not reused.
    ``require_cursor=True`` also drops pages whose envelope has no
    ``response_metadata.next_cursor`` string (an empty string is fine), for
    parity with clients that discard such pages.
    """
    return explode_messages(accepted_page_rows(history_pages), require_cursor)


def explode_messages(rows: DataFrame, require_cursor: bool = False) -> DataFrame:
    """Message objects of already-chosen history page rows (body included)."""
    # A body that is not a JSON object has no messages array, and exploding
    # a null array yields no rows, so the body is parsed exactly once here.
    rows = J.with_parsed(rows, name="_doc")
    doc = F.col("_doc")
    items = J.array_at(doc, "$.messages")
    if require_cursor:
        items = F.when(J.is_string(doc, "$.response_metadata.next_cursor"), items)
    exploded = rows.select("workspace", "channel_id", "page_no", "page_id", "fetched_at",
                           F.posexplode(items).alias("pos", "msg"))
    objects = exploded.filter(J.is_object(F.col("msg"))).select(*K, "page_id", "fetched_at", "msg")
    return with_message_fields(objects)


def history_messages_text(messages: DataFrame) -> DataFrame:
    """history_messages with the document as JSON text."""
    return messages.select(*K, "page_id", J.json_text(F.col("msg")).alias("msg"))


# ---------------------------------------------------------------- fields

# Scalar fields read once, when messages are unnested.  Every job reads
# these columns instead of walking the document again; a VARIANT lookup in a
# conditional branch would otherwise be repeated for every branch.
BASE_FIELDS = {
    "m_type": "$.type",
    "m_subtype": "$.subtype",
    "m_text": "$.text",
    "m_ts": "$.ts",
    "m_user": "$.user",
    "m_bot_id": "$.bot_id",
    "m_username": "$.username",
}


def with_message_fields(messages: DataFrame) -> DataFrame:
    """Add the typed base fields (null unless the JSON value is a string)."""
    keep = [c for c in messages.columns if c not in BASE_FIELDS]
    return messages.select(*keep, *[J.string_at(F.col("msg"), path).alias(name)
                                    for name, path in BASE_FIELDS.items()])


def type_str() -> Column:
    return F.col("m_type")


def subtype_str() -> Column:
    return F.col("m_subtype")


def is_message() -> Column:
    return F.coalesce(type_str() == "message", F.lit(False))


def subtype_is(value: str) -> Column:
    return F.coalesce(subtype_str() == value, F.lit(False))


def text_str() -> Column:
    return F.col("m_text")


def ts_str() -> Column:
    return F.col("m_ts")


def user_str() -> Column:
    return F.col("m_user")


def bot_id_str() -> Column:
    return F.col("m_bot_id")


def username_str() -> Column:
    return F.col("m_username")


def event_time() -> Column:
    return ts_to_timestamp(ts_str())


def field_columns() -> list[Column]:
    """Flat scalar fields of a message, with stand-ins and event time."""
    return [
        F.coalesce(type_str(), F.lit(MISSING_TYPE)).alias("type"),
        F.coalesce(subtype_str(), F.lit(MISSING_SUBTYPE)).alias("subtype"),
        F.coalesce(text_str(), F.lit(MISSING_TEXT)).alias("text"),
        F.coalesce(ts_str(), F.lit(MISSING_TS)).alias("ts"),
        user_str().alias("user"),
        username_str().alias("username"),
        bot_id_str().alias("bot_id"),
        event_time().alias("event_time")]


def message_fields(messages: DataFrame) -> DataFrame:
    """Flat scalar fields of every message."""
    return messages.select(*K, *field_columns())


def flag_columns() -> dict[str, Column]:
    """Shape predicates used by the bucket rules; none is ever null."""
    username = username_str()
    return {
        "is_message": is_message(),
        "has_subtype": subtype_str().isNotNull(),
        "has_file": J.is_object(F.col("msg"), "$.file"),
        "has_replies": J.is_array(F.col("msg"), "$.replies"),
        "has_reactions": J.is_array(F.col("msg"), "$.reactions"),
        "has_attachments": J.is_array(F.col("msg"), "$.attachments"),
        "has_username": F.coalesce(username != "", F.lit(False)),
        "has_bot_id": bot_id_str().isNotNull(),
        "has_initial_comment": J.is_object(F.col("msg"), "$.file.initial_comment"),
        "has_comment_reactions": J.is_array(F.col("msg"), "$.comment.reactions"),
    }


def message_flags(messages: DataFrame) -> DataFrame:
    return messages.select(*K, *[c.alias(n) for n, c in flag_columns().items()])


# ---------------------------------------------------------------- files

def file_id() -> Column:
    return J.string_or(F.col("msg"), "$.file.id", MISSING_FILE_ID)


def file_columns() -> dict[str, Column]:
    """Metadata of a message's file, with stand-ins for missing values."""
    msg = F.col("msg")
    return {
        **{name: J.string_or(msg, f"$.file.{key}", default) for name, key, default in FILE_STRING_FIELDS},
        **{t: J.string_at(msg, f"$.file.{t}") for t in FILE_THUMBS},
        "timestamp": F.coalesce(J.int_at(msg, "$.file.timestamp"), F.lit(0)),
        "created": F.coalesce(J.int_at(msg, "$.file.created"), F.lit(0)),
        "is_external": F.coalesce(J.bool_at(msg, "$.file.is_external"), F.lit(False)),
    }


def message_files(messages: DataFrame) -> DataFrame:
    """File metadata for every message carrying a ``file`` object."""
    return messages.filter(J.is_object(F.col("msg"), "$.file")).select(
        *K, *[c.alias(name) for name, c in file_columns().items()])


IC = "$.file.initial_comment"


def initial_comment_valid() -> Column:
    """The initial comment decodes: an object whose id/user are strings and
    timestamp an integer, each possibly absent or null."""
    return (J.is_object(F.col("msg"), IC)
            & J.optional_ok(F.col("msg"), f"{IC}.id", J.is_string(F.col("msg"), f"{IC}.id"))
            & J.optional_ok(F.col("msg"), f"{IC}.user", J.is_string(F.col("msg"), f"{IC}.user"))
            & J.optional_ok(F.col("msg"), f"{IC}.timestamp", J.is_int(F.col("msg"), f"{IC}.timestamp")))


def initial_comment_ref() -> Column:
    """(id, timestamp, user) of the initial comment, with defaults; null if invalid."""
    return F.when(initial_comment_valid(), F.struct(
        F.coalesce(J.string_at(F.col("msg"), f"{IC}.id"), F.lit("")).alias("id"),
        F.coalesce(J.int_at(F.col("msg"), f"{IC}.timestamp"), F.lit(0)).alias("timestamp"),
        F.coalesce(J.string_at(F.col("msg"), f"{IC}.user"), F.lit("")).alias("user")))


def initial_comments(messages: DataFrame) -> DataFrame:
    """Initial comments of shared files, decoded to comment references."""
    ref = initial_comment_ref()
    return messages.filter(initial_comment_valid()).select(
        *K, ref["id"].alias("comment_id"), ref["timestamp"].alias("timestamp"),
        ref["user"].alias("user"), J.string_at(F.col("msg"), f"{IC}.comment").alias("comment"))


# ---------------------------------------------------------------- children

def _reaction_elements(path: str) -> Column:
    """Reactions as array<struct<name, users>>; a bad element becomes ('', [])."""
    def one(x: Column) -> Column:
        users = J.array_at(x, "$.users")
        good = (J.is_object(x) & J.is_string(x, "$.name")
                & F.coalesce(J.all_strings(users), F.lit(False)))
        return F.when(good, F.struct(
            J.string_at(x, "$.name").alias("name"),
            J.strings_of(users).alias("users"))).otherwise(F.struct(
                F.lit("").alias("name"),
                F.array().cast("array<string>").alias("users")))
    return F.transform(J.array_at(F.col("msg"), path), one)


def reaction_list() -> Column:
    return _reaction_elements("$.reactions")


def comment_reaction_list() -> Column:
    return _reaction_elements("$.comment.reactions")


def reply_list() -> Column:
    """Replies as array<struct<ts, user>>; a bad element becomes ('', '')."""
    def one(x: Column) -> Column:
        good = J.is_object(x) & J.is_string(x, "$.ts") & J.is_string(x, "$.user")
        return F.when(good, F.struct(J.string_at(x, "$.ts").alias("ts"),
                                     J.string_at(x, "$.user").alias("user"))
                      ).otherwise(F.struct(F.lit("").alias("ts"), F.lit("").alias("user")))
    return F.transform(J.array_at(F.col("msg"), "$.replies"), one)


def _explode_children(messages: DataFrame, items: Column, pos_name: str) -> DataFrame:
    return (messages.select(*K, items.alias("items"))
            .filter(F.col("items").isNotNull())
            .select(*K, F.posexplode("items").alias(pos_name, "item")))


def message_reactions(messages: DataFrame) -> DataFrame:
    ex = _explode_children(messages, reaction_list(), "reaction_pos")
    return ex.select(*K, "reaction_pos", "item.name", "item.users")


def comment_reactions(messages: DataFrame) -> DataFrame:
    items = F.when(J.is_object(F.col("msg"), "$.comment"), comment_reaction_list())
    ex = _explode_children(messages, items, "reaction_pos")
    return ex.select(*K, "reaction_pos", "item.name", "item.users")


def message_replies(messages: DataFrame) -> DataFrame:
    ex = _explode_children(messages, reply_list(), "reply_pos")
    return ex.select(*K, "reply_pos", "item.ts", "item.user")


def message_attachments(messages: DataFrame) -> DataFrame:
    ex = _explode_children(messages, J.array_at(F.col("msg"), "$.attachments"), "att_pos")
    return ex.select(*K, "att_pos", J.json_text(F.col("item")).alias("attachment"))


# ---------------------------------------------------------------- documents

def set_json_key(doc: Column, key: str, value: Column) -> Column:
    """``doc`` with top-level ``key`` set to ``value``; non-objects unchanged.

    ``value`` is a VARIANT column.  All other members are kept as they are.
    """
    members = J.map_at(doc, "$")
    kept = F.map_filter(members, lambda k, v: k != F.lit(key))
    updated = F.map_concat(kept, F.create_map(F.lit(key), value))
    return F.when(members.isNotNull(), F.to_variant_object(updated)).otherwise(doc)


def inject_json_key(df: DataFrame, doc_col: str, key: str, value: Column) -> DataFrame:
    """Add or replace ``key`` in every document of ``doc_col`` (VARIANT)."""
    return df.withColumn(doc_col, set_json_key(F.col(doc_col), key, J.to_variant(value)))
