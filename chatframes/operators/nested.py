"""Sieved messages as complete nested records, and their parts as JSON objects.

The bucket tables of the sieve hold counts in place of lists. Here every message
keeps its attachments, reactions, replies, file and comments, either as typed
nested columns or as one JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframes.functions import json_fields as J
from chatframes.operators import legacy as L
from chatframes.operators import messages as M
from chatframes.operators import sieve as S
from chatframes.operators.export import FILE_EXPORT_KEYS
from chatframes.operators.mentions import all_mentions_col, comment_mentions_col
from chatframes.operators.messages import K

SHARE_FIELDS = ["type", "subtype", "text", "file", "comments", "comment", "user", "bot_id", "ts", "mentions"]
NULLS = {"ignoreNullFields": "false"}


def _listed(items: Column) -> Column:
    return F.coalesce(items, F.array())


def _file() -> Column:
    columns = M.file_columns()
    columns["id"] = columns.pop("file_id")
    return F.struct(*[columns[name].alias(name) for name in [*FILE_EXPORT_KEYS, *M.FILE_THUMBS]])


def _bucket_fields(blocked: list[str]) -> dict[str, tuple[Column, dict[str, Column]]]:
    """Per bucket that needs no join: which messages it takes, and their fields."""
    text = F.coalesce(M.text_str(), F.lit(M.MISSING_TEXT))
    ts = F.coalesce(M.ts_str(), F.lit(M.MISSING_TS))
    post = {"type": M.type_str(), "text": text, "attachments": J.array_at(F.col("msg"), "$.attachments"), "ts": ts,
            "reactions": _listed(M.reaction_list()), "replies": _listed(M.reply_list()), "mentions": all_mentions_col(blocked)}
    bot = {"subtype": M.subtype_str(), "username": M.username_str(), "bot_id": M.bot_id_str()}
    comment = {"type": M.type_str(), "subtype": M.subtype_str(), "text": text, "user": S.comment_user(),
               "comment": S.notable_comment(blocked), "mentions": comment_mentions_col(blocked),
               "reactions": _listed(M.comment_reaction_list()), "ts": ts}
    return {"bot": (S.in_bot(), post | bot), "user_attachment": (S.in_user_attachment(), post | {"user": M.user_str()}),
            "file_comment": (S.in_file_comment(), comment)}


def _shares(messages: DataFrame, blocked: list[str], scope: str) -> DataFrame:
    more = {"type": M.type_str(), "subtype": M.subtype_str(), "file": _file()}
    return S.file_share_messages(messages, blocked, scope, more).select(*K, *SHARE_FIELDS)


def record_tables(messages: DataFrame, blocked: list[str], scope: str = "channel") -> dict[str, DataFrame]:
    """One table per bucket, with typed nested columns; other messages stay whole documents."""
    tables = {name: messages.filter(taken).select(*K, *[c.alias(field) for field, c in fields.items()])
              for name, (taken, fields) in _bucket_fields(blocked).items()}
    return tables | {"file_share": _shares(messages, blocked, scope),
                     "other": messages.filter(S.in_other()).select(*K, S.with_mentions(blocked).alias("msg"))}


def sieved_records(messages: DataFrame, blocked: list[str], scope: str = "channel") -> DataFrame:
    """Every sieved message as one JSON object per bucket that takes it.

    Missing values are written as null, except thumbnails of files, which are left
    out. Only file shares are shuffled, to meet their comments; all other buckets
    are filled in one pass.
    """
    records = {name: (taken, F.to_json(F.struct(*[c.alias(field) for field, c in fields.items()]), NULLS))
               for name, (taken, fields) in _bucket_fields(blocked).items()}
    records["other"] = S.in_other(), J.json_text(S.with_mentions(blocked))
    entries = [F.when(taken, F.struct(F.lit(name).alias("bucket"), record.alias("record")))
               for name, (taken, record) in records.items()]
    plain = messages.select(*K, F.explode(F.array_compact(F.array(*entries))).alias("e")).select(*K, "e.*")
    file = F.parse_json(F.to_json("file")).alias("file")
    shares = _shares(messages, blocked, scope).select(
        *K, F.lit("file_share").alias("bucket"),
        F.to_json(F.struct(*[file if name == "file" else name for name in SHARE_FIELDS]), NULLS).alias("record"))
    return plain.unionByName(shares)


def nested_records_json(messages: DataFrame, legacy_pages: DataFrame) -> DataFrame:
    """Reactions, replies, comment references and legacy attachments as JSON objects.

    One row per object, with the key of its message and its place in the list. A
    comment that belongs to two shares of a file gives two rows.
    """
    def objects(items: Column) -> Column:
        return F.transform(items, lambda x: F.to_json(x, NULLS))

    def listed(rows: DataFrame, lists: dict[str, Column]) -> DataFrame:
        found = F.array(*[F.struct(F.lit(kind).alias("kind"), objects(items).alias("items")) for kind, items in lists.items()])
        return (rows.select(*K, F.explode(found).alias("e"))
                .select("e.kind", *K, F.posexplode("e.items").alias("child_pos", "json")))

    def legacy(rows: DataFrame, kind: str, place: str) -> DataFrame:
        fields = [c for c in rows.columns if c not in (*K, place)]
        return rows.select(F.lit(kind).alias("kind"), *K, F.col(place).alias("child_pos"),
                           F.to_json(F.struct(*fields), NULLS).alias("json"))

    commented = F.when(J.is_object(F.col("msg"), "$.comment"), M.comment_reaction_list())
    return (listed(messages, {"reaction": M.reaction_list(), "comment_reaction": commented, "reply": M.reply_list()})
            .unionByName(listed(S.file_share_messages(messages, []), {"comment_ref": F.col("comments")}))
            .unionByName(legacy(L.legacy_attachments(legacy_pages), "legacy_attachment", "att_pos"))
            .unionByName(legacy(L.legacy_reactions(legacy_pages), "legacy_reaction", "reaction_pos")))
