"""Jobs that write their results: tables, quarantines, exports and stores.

Every writer takes the output folder as an argument and writes with
overwrite semantics per folder, so re-running a job replaces its output
instead of appending to it.  The wide history bodies are parsed once into a
messages table (partitioned by workspace) that every message job can read
back instead of parsing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframes.operators import directory as D
from chatframes.operators import export as X
from chatframes.operators import legacy as L
from chatframes.operators import messages as M
from chatframes.operators import nested as N
from chatframes.operators import pages as P
from chatframes.operators import sieve as S
from chatframes.operators import store
from chatframes.operators import team as T
from chatframes.plans.queries import (
    STORE_KEY, STORE_ORDER, blocked, channel_transcripts, message_store_rows, pages, reply_pages, thread_reply_messages)
from chatframes.session import configure


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_accepted_pages(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The accepted page set, plus a quarantine of unparsable accepted bodies."""
    landed = pages(spark, data_dir)
    accepted = P.accepted_pages(landed)
    _write(accepted, f"{out_dir}/accepted_pages", ["source"])
    _write(accepted.filter(~F.col("parsed")).select("source", "workspace", "channel_id",
                                                    "page_no", "page_id"),
           f"{out_dir}/quarantine/unparsable_pages")


def store_history_messages(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Parse accepted history pages once and keep the messages, partitioned by
    workspace, as (K, page_id, fetched_at, msg VARIANT).  Returns the stored
    table read back."""
    configure(spark)
    msgs = M.history_messages(pages(spark, data_dir, "history_pages"))
    _write(msgs.repartition("workspace", "channel_id", "page_no"), path, ["workspace"])
    return read_history_messages(spark, path)


def read_history_messages(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return M.with_message_fields(df.select(*M.K, "page_id", "fetched_at", "msg"))


def write_conversation_sieve(spark: SparkSession, data_dir: str, out_dir: str,
                             scope: str = "channel", blocked_set: list[str] | None = None) -> None:
    """The main job: accept pages, quarantine unparsable history pages, store
    the messages once, then write the five buckets and the long form."""
    write_accepted_pages(spark, data_dir, out_dir)
    msgs = store_history_messages(spark, data_dir, f"{out_dir}/history_messages")
    chosen = blocked(spark, data_dir) if blocked_set is None else blocked_set
    for name, df in S.sieve(msgs, chosen, scope).items():
        target = "long_form" if name == "long" else f"buckets/{name}"
        _write(df, f"{out_dir}/{target}", ["workspace"])


def write_sieved_records(spark: SparkSession, data_dir: str, out_dir: str, scope: str = "channel") -> None:
    """Each bucket as a table of its own, with typed nested columns."""
    messages = store_history_messages(spark, data_dir, f"{out_dir}/history_messages")
    for name, table in N.record_tables(messages, blocked(spark, data_dir), scope).items():
        _write(table, f"{out_dir}/records/{name}", ["workspace"])


def write_user_directory(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    landed = pages(spark, data_dir, "user_pages")
    _write(D.user_directory_load(landed), f"{out_dir}/users")
    _write(D.user_directory_rejects(landed), f"{out_dir}/quarantine/users")


def write_channel_directory(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    landed = pages(spark, data_dir, "channel_pages")
    _write(D.channel_directory_load(landed), f"{out_dir}/channels")
    _write(D.channel_directory_rejects(landed), f"{out_dir}/quarantine/channels")


def write_team_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Team records with their errors kept."""
    _write(T.team_details_load(pages(spark, data_dir, "team_pages", "emoji_pages")),
           f"{out_dir}/teams")


def write_legacy_history(spark: SparkSession, data_dir: str, out_dir: str,
                         on_error: str = "drop_record") -> None:
    landed = pages(spark, data_dir, "legacy_pages")
    _write(L.legacy_history_load(landed, on_error), f"{out_dir}/legacy_messages")
    _write(L.legacy_rejects(landed), f"{out_dir}/quarantine/legacy_messages")


def export_files_json(spark: SparkSession, data_dir: str, path: str) -> None:
    """File records of qualifying shares as JSON lines."""
    msgs = M.history_messages(pages(spark, data_dir, "history_pages"))
    X.export_files_json(msgs).select("json").write.mode("overwrite").text(path)


def export_users_json(spark: SparkSession, data_dir: str, path: str,
                      envelopes: bool = False) -> None:
    """Decoded users as JSON lines, or regrouped into one listing per page."""
    landed = pages(spark, data_dir, "user_pages")
    out = X.export_users_json(landed)
    if envelopes:
        accepted = P.page_envelopes(landed).join(P.accepted_pages(landed).select("source", "page_id"),
                                                 ["source", "page_id"], "left_semi")
        out = X.user_page_envelopes(out, accepted)
    out.select("json").write.mode("overwrite").text(path)


def export_channels_json(spark: SparkSession, data_dir: str, path: str, envelopes: bool = False) -> None:
    """Decoded channels as JSON lines, or regrouped into one listing per page."""
    landed = pages(spark, data_dir, "channel_pages")
    out = X.export_channels_json(landed)
    if envelopes:
        out = X.channel_page_envelopes(out, P.page_envelopes(P.accepted_page_rows(landed)))
    out.select("json").write.mode("overwrite").text(path)


def export_nested_records_json(spark: SparkSession, data_dir: str, path: str) -> None:
    """Reactions, replies, comment references and legacy attachments as JSON lines, in a folder for each kind."""
    records = N.nested_records_json(M.history_messages(pages(spark, data_dir, "history_pages")), pages(spark, data_dir, "legacy_pages"))
    records.select("kind", "json").write.mode("overwrite").partitionBy("kind").text(path)


def write_thread_replies(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The replies of all landed threads, and a quarantine of reply pages that can't be read."""
    _write(thread_reply_messages(spark, data_dir), f"{out_dir}/thread_replies", ["workspace"])
    _write(P.unparsable_accepted(reply_pages(spark, data_dir)), f"{out_dir}/quarantine/thread_replies")


def write_transcripts(spark: SparkSession, data_dir: str, path: str) -> None:
    """One folder per channel with its lines in order, also across files."""
    lines = channel_transcripts(spark, data_dir)
    order = ["workspace", "channel_id", "line_no"]
    _write(lines.repartitionByRange(*order).sortWithinPartitions(*order), path, order[:2])


MESSAGE_STORE = store.StoreKind(lambda rows: message_store_rows(M.explode_messages(rows)), STORE_KEY, STORE_ORDER)
USER_STORE = store.StoreKind(lambda rows: D.valid_users(rows, accepted=True), D.RECORD_KEY, D.RECORD_ORDER)
CHANNEL_STORE = store.StoreKind(lambda rows: D.valid_channels(rows, accepted=True), D.RECORD_KEY, D.RECORD_ORDER)


def merge_message_store(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Merge landed history messages into the message store at ``path``."""
    return store.merge(pages(spark, data_dir, "history_pages"), path, MESSAGE_STORE)


def merge_user_dimension(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    return store.merge(pages(spark, data_dir, "user_pages"), path, USER_STORE)


def merge_channel_dimension(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    return store.merge(pages(spark, data_dir, "channel_pages"), path, CHANNEL_STORE)
