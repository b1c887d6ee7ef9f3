"""JSON exports of file, user and channel records, and of error answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.operators import messages as M
from chatframes.operators.directory import USER_COLUMNS, user_directory_load, valid_channels
from chatframes.operators.pages import page_envelopes
from chatframes.operators.sieve import is_share

FILE_EXPORT_KEYS = ["filetype", "id", "title", "url_private", "external_type", "timestamp",
                    "pretty_type", "name", "mimetype", "permalink", "created", "mode"]


def export_files_json(messages: DataFrame) -> DataFrame:
    """File records of qualifying shares as JSON objects.

    Thumbnails are written only when present, so an empty string is kept
    and a missing value is left out.
    """
    files = M.message_files(messages.filter(is_share())).withColumnRenamed("file_id", "id")
    record = F.struct(*FILE_EXPORT_KEYS, *M.FILE_THUMBS)
    return files.select(*M.K, F.to_json(record, {"ignoreNullFields": "true"}).alias("json"))


def export_users_json(pages: DataFrame) -> DataFrame:
    """Decoded user records as flat JSON objects, nulls written."""
    users = user_directory_load(pages)
    record = F.struct(*USER_COLUMNS)
    return users.select("workspace", "page_no", "pos",
                        F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))


def user_page_envelopes(users_json: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Regroup exported users into one listing envelope per (workspace, page_no).

    ``envelopes`` has the ``cache_ts`` of each accepted page, which is written
    as it was, or as null where the page had none.

    A page holds at most one API page of members, so the per-page list is
    bounded by the page size.
    """
    times = envelopes.select("workspace", "page_no", "cache_ts")
    grouped = users_json.join(times, ["workspace", "page_no"], "left").groupBy("workspace", "page_no").agg(
        F.max("cache_ts").alias("cache_ts"),
        F.sort_array(F.collect_list(F.struct("pos", "json"))).alias("rows"))
    members = F.concat(F.lit("["), F.array_join(F.transform("rows", lambda r: r["json"]), ","),
                       F.lit("]"))
    body = F.concat(F.lit('{"ok":true,"members":'), members,
                    F.lit(',"cache_ts":'), F.coalesce(F.col("cache_ts").cast("string"), F.lit("null")), F.lit("}"))
    return grouped.select("workspace", "page_no", body.alias("json"))


CHANNEL_EXPORT_KEYS = ["id", "name", "is_channel", "created", "creator", "is_archived", "is_general", "name_normalized", "is_shared",
                       "is_org_shared", "is_member", "is_private", "is_mpim", "members", "previous_names", "num_members"]


def export_channels_json(pages: DataFrame) -> DataFrame:
    """Decoded channel records as JSON objects, with topic and purpose as objects of their own."""
    record = F.struct(*CHANNEL_EXPORT_KEYS, F.col("topic_record").alias("topic"), F.col("purpose_record").alias("purpose"))
    return valid_channels(pages).select("workspace", "page_no", "pos", F.to_json(record).alias("json"))


def channel_page_envelopes(channels_json: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Regroup exported channels into one listing envelope per accepted page.

    ``envelopes`` has the ``next_cursor`` of each page, null where the page had none. Pages
    without a valid record get an empty list. A list is bounded by the page size.
    """
    lists = channels_json.groupBy("workspace", "page_no").agg(F.sort_array(F.collect_list(F.struct("pos", "json"))).alias("rows"))
    channels = F.coalesce(F.array_join(F.transform("rows", lambda r: r["json"]), ","), F.lit(""))
    cursor = F.when(F.col("next_cursor").isNotNull(), F.to_json(F.struct("next_cursor")))
    return envelopes.join(lists, ["workspace", "page_no"], "left").select("workspace", "page_no", F.concat(
        F.lit('{"ok":true,"channels":['), channels, F.lit('],"response_metadata":'), F.coalesce(cursor, F.lit("null")), F.lit("}")).alias("json"))


def export_errors_json(pages: DataFrame) -> DataFrame:
    """Error answers of all endpoints, whatever their HTTP status, with their ``ok`` and ``error``."""
    answers = page_envelopes(pages).filter(F.col("ok").isNotNull() & F.col("error").isNotNull())
    return answers.select("source", "page_id", "workspace", F.to_json(F.struct("ok", "error")).alias("json"))


def to_json_lines(df: DataFrame, keys: list[str], columns: list[str] | None = None,
                  write_nulls: bool = True) -> DataFrame:
    """Any decoded table as (keys..., json) with one flat object per row.

    Nested structs and arrays (topics, purposes, reactions, replies, comment
    references) are written as nested JSON.  ``write_nulls`` keeps null
    fields as JSON null rather than leaving them out.
    """
    cols = columns or [c for c in df.columns if c not in keys]
    opts = {"ignoreNullFields": "false" if write_nulls else "true"}
    return df.select(*keys, F.to_json(F.struct(*cols), opts).alias("json"))
