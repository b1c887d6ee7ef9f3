"""Strict decoding of the deprecated history endpoint.

Its records are bot messages: ``type, subtype, ts, text, bot_id`` are all
required strings, so an ordinary human post does not decode.  Attachments and
reactions are optional arrays whose elements must decode completely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframes.functions import json_fields as J
from chatframes.operators.pages import accepted_page_rows
from chatframes.operators.records import apply_on_error, explode_objects, first_failure

K = ["workspace", "channel_id", "page_no", "pos"]
REQUIRED = ["type", "subtype", "ts", "text", "bot_id"]


def _attachment_ok(x: Column) -> Column:
    return (J.is_object(x)
            & J.is_string(x, "$.fallback") & J.is_string(x, "$.text")
            & J.is_string(x, "$.pretext") & J.is_string(x, "$.color")
            & J.is_int(x, "$.id")
            & F.coalesce(J.all_strings(J.array_at(x, "$.mrkdwn_in")), F.lit(False)))


def _reaction_ok(x: Column) -> Column:
    return (J.is_object(x) & J.is_string(x, "$.name")
            & F.coalesce(J.all_strings(J.array_at(x, "$.users")), F.lit(False)))


def _optional_array_ok(path: str, element_ok) -> Column:
    items = J.array_at(F.col("rec"), path)
    return J.is_absent(F.col("rec"), path) | F.coalesce(F.forall(items, element_ok), F.lit(False))


def legacy_records(pages: DataFrame) -> DataFrame:
    """Every message object on accepted parsed legacy pages, with ``error``."""
    rows = accepted_page_rows(pages.filter(F.col("source") == "legacy_pages"))
    docs = J.with_doc(rows).select("workspace", "channel_id", "page_no", "page_id", "doc",
                                   "parsed")
    recs = explode_objects(docs, J.array_at(F.col("doc"), "$.messages"),
                           ["workspace", "channel_id", "page_no", "page_id"])
    checks = ([(f, J.is_string(F.col("rec"), f"$.{f}")) for f in REQUIRED]
              + [("attachments", _optional_array_ok("$.attachments", _attachment_ok)),
                 ("reactions", _optional_array_ok("$.reactions", _reaction_ok))])
    return recs.select(
        *K, "page_id", "rec",
        *[J.string_at(F.col("rec"), f"$.{f}").alias(f) for f in REQUIRED],
        F.coalesce(F.size(J.array_at(F.col("rec"), "$.attachments")), F.lit(0)).cast("int").alias("attachment_count"),
        F.coalesce(F.size(J.array_at(F.col("rec"), "$.reactions")), F.lit(0)).cast("int").alias("reaction_count"),
        first_failure(checks).alias("error"))


def legacy_history_load(pages: DataFrame, on_error: str = "drop_record") -> DataFrame:
    recs = apply_on_error(legacy_records(pages), ["workspace", "channel_id", "page_id"], on_error)
    cols = [*K, *REQUIRED, "attachment_count", "reaction_count"]
    return recs.select(*cols, "error") if on_error == "flag" else recs.select(*cols)


def legacy_rejects(pages: DataFrame) -> DataFrame:
    """Quarantine: invalid legacy records with their key and first failing field."""
    return legacy_records(pages).filter(F.col("error").isNotNull()).select(*K, "page_id", "error")


def legacy_attachments(pages: DataFrame) -> DataFrame:
    """One row per attachment of each valid legacy record, in order."""
    valid = legacy_records(pages).filter(F.col("error").isNull())
    ex = (valid.select(*K, J.array_at(F.col("rec"), "$.attachments").alias("a"))
          .filter(F.col("a").isNotNull())
          .select(*K, F.posexplode("a").alias("att_pos", "x")))
    x = F.col("x")
    return ex.select(
        *K, "att_pos",
        *[J.string_at(x, f"$.{f}").alias(f) for f in ("fallback", "text", "pretext", "color")],
        J.int_at(x, "$.id").alias("id"),
        J.strings_of(J.array_at(x, "$.mrkdwn_in")).alias("mrkdwn_in"))


def legacy_reactions(pages: DataFrame) -> DataFrame:
    """One row per reaction of each valid legacy record, with its users in order."""
    valid = legacy_records(pages).filter(F.col("error").isNull())
    ex = (valid.select(*K, J.array_at(F.col("rec"), "$.reactions").alias("r"))
          .select(*K, F.posexplode("r").alias("reaction_pos", "x")))
    x = F.col("x")
    return ex.select(*K, "reaction_pos", J.string_at(x, "$.name").alias("name"),
                     J.strings_of(J.array_at(x, "$.users")).alias("users"))
