"""Streaming jobs over landing history pages.

Every job is a ``foreachBatch`` sink over a file stream of landed page rows:
the page ledger (``chatframes.streaming.ledger``) admits only responses that
may still be accepted, each job writes its per-page results under its root
folder keyed by batch id, and Spark's checkpoint records which files have
been consumed.  A restart replays at most the unfinished batch, whose
folders are overwritten, so results are exactly-once and independent of
arrival order and batch sizes.  No watermark is used: pages may land weeks
late and must still count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatframes.functions.json_fields import with_doc
from chatframes.functions.times import utc_hour
from chatframes.operators import messages as M
from chatframes.operators import sieve as S
from chatframes.operators.activity import mention_rows
from chatframes.operators.records import latest_per_key
from chatframes.sources.landed import CHANNEL_PAGE_SCHEMA, to_unified, with_places
from chatframes.streaming.ledger import PageLedger, read_batches, write_batch, write_buckets

# Files that a micro-batch takes at most, so that a backlog isn't one batch.
FILES_A_BATCH = 1000


def history_page_stream(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files_per_trigger: int | None = FILES_A_BATCH) -> DataFrame:
    """A file stream of landed history page rows in the unified page layout."""
    reader = spark.readStream.schema(CHANNEL_PAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return to_unified(with_places(reader.parquet(folder)), "history_pages")


def _start(stream: DataFrame, root: str, process: Callable[[DataFrame, int], None],
           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option(
        "checkpointLocation", f"{root}/_checkpoint")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- accepted pages

def start_accepted_pages(stream: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Keep the ledger of accepted-page candidates current."""
    ledger = PageLedger(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        ledger.admit(batch, batch_id, parsed=True)

    return _start(stream, root, process, **trigger)


def read_accepted_pages(spark: SparkSession, root: str) -> DataFrame:
    chosen = PageLedger(root).chosen(spark)
    cols = ["source", "workspace", "channel_id", "page_no", "page_id", "fetched_at", "parsed"]
    if chosen is None:
        return spark.createDataFrame([], "source string, workspace string, channel_id string, "
                                         "page_no int, page_id bigint, fetched_at timestamp, "
                                         "parsed boolean")
    return chosen.select(*cols)


# ---------------------------------------------------------------- sieve

def start_conversation_sieve(stream: DataFrame, blocked: list[str], root: str,
                             **trigger) -> StreamingQuery:
    """Sieve each newly admitted page (page-scope comment matching).

    Each batch stores its messages under ``messages/`` and writes the five
    bucket tables from them, tagged with the page id they came from. The long
    form is written from the bucket tables.
    """
    ledger = PageLedger(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Parse the batch's bodies once: store its messages, then build
        # every bucket table from the stored rows.
        stored = f"{root}/messages/batch_id={batch_id}"
        M.explode_messages(ledger.admit(batch, batch_id)).write.mode("overwrite").parquet(stored)
        msgs = batch.sparkSession.read.parquet(stored)

        def store(name: str, table: DataFrame) -> DataFrame:
            write_batch(table, f"{root}/buckets/{name}", batch_id)
            return batch.sparkSession.read.schema(table.schema).parquet(f"{root}/buckets/{name}/batch_id={batch_id}")

        S.sieve(msgs, blocked, scope="page", tags=["page_id"], store=store)

    return _start(stream, root, process, **trigger)


def read_sieve_bucket(spark: SparkSession, root: str, bucket: str = "long") -> DataFrame | None:
    """A bucket table (or the long form) resolved to accepted pages."""
    rows = read_batches(spark, f"{root}/buckets/{bucket}")
    if rows is None:
        return None
    return PageLedger(root).resolve(spark, rows).drop("page_id", "batch_id")


# ---------------------------------------------------------------- file shares

def start_file_shares(stream: DataFrame, blocked: list[str], root: str, **trigger) -> StreamingQuery:
    """Keep every file share complete, with comments from any page of its channel.

    Shares and comments are stored as narrow rows. Each batch rebuilds the shares of those
    buckets of channels that got new pages, so late comments take their place in the list,
    and what came from pages that are no longer accepted disappears.
    """
    ledger = PageLedger(root)

    def in_buckets(rows: DataFrame) -> DataFrame:
        source = rows.withColumn("source", F.lit("history_pages"))
        return source.select(*rows.columns, ledger.bucket().alias("bucket"))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = ledger.admit(batch, batch_id)
        parts = S.share_parts(M.explode_messages(rows), blocked, None, "page_id")
        write_buckets(in_buckets(parts), f"{root}/parts", batch_id)
        changed = ledger.touched(spark, batch_id)
        stored = read_batches(spark, f"{root}/parts")
        if stored is not None and changed:
            accepted = ledger.resolve(spark, stored.filter(F.col("bucket").isin(changed)), changed)
            shares = S.complete_shares(accepted.drop("page_id", "batch_id", "bucket"))
            write_buckets(in_buckets(shares), f"{root}/shares", batch_id)
            # Readers turn to the new shares only now that they are complete.
            write_batch(spark.createDataFrame([(b,) for b in changed], "bucket int"), f"{root}/current", batch_id)

    return _start(stream, root, process, **trigger)


def read_file_shares(spark: SparkSession, root: str) -> DataFrame | None:
    """The file shares as of the last complete batch of each bucket."""
    shares, current = read_batches(spark, f"{root}/shares"), read_batches(spark, f"{root}/current")
    if shares is None or current is None:
        return None
    newest = current.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
    return shares.join(F.broadcast(newest), ["bucket", "batch_id"]).drop("bucket", "batch_id")


# ---------------------------------------------------------------- running counts

def _start_counts(stream: DataFrame, root: str, contributions: Callable[[DataFrame], DataFrame],
                  **trigger) -> StreamingQuery:
    """Store what each admitted page adds to the counts, tagged with ``page_id``.

    A late page can cause another one to be rejected, whose counts must then
    go. So the small per-page rows are kept, and totals are taken from the
    accepted pages when they are read. A batch reads none of the earlier ones.
    """
    ledger = PageLedger(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(contributions(ledger.admit(batch, batch_id)), f"{root}/contrib", batch_id)

    return _start(stream, root, process, **trigger)


def read_counts(spark: SparkSession, root: str, key: list[str]) -> DataFrame | None:
    """Totals by ``key`` over the pages accepted so far."""
    parts = read_batches(spark, f"{root}/contrib")
    if parts is None:
        return None
    totals = [F.sum("n").cast("bigint").alias("messages"), F.countDistinct("user").alias("authors")] \
        if key == HOURLY_KEY else [F.sum("n").cast("bigint").alias("mentions")]
    return PageLedger(root).resolve(spark, parts).groupBy(*key).agg(*totals)


def _read_latest(spark: SparkSession, root: str, key: list[str], before: int | None = None) -> DataFrame | None:
    """For each key, its row from the latest batch that wrote one."""
    out = read_batches(spark, f"{root}/output", before)
    if out is None:
        return None
    return latest_per_key(out.withColumnRenamed("batch_id", "_batch"), key, ["_batch"]).drop("_batch")


HOURLY_KEY = ["workspace", "channel_id", "hour"]


def _hourly_contributions(rows: DataFrame) -> DataFrame:
    msgs = M.explode_messages(rows)
    facts = msgs.filter(M.is_message()).select(
        "page_id", "workspace", "channel_id", utc_hour(M.event_time()).alias("hour"),
        M.user_str().alias("user"))
    return (facts.filter(F.col("hour").isNotNull())
            .groupBy("page_id", *HOURLY_KEY, "user").agg(F.count(F.lit(1)).alias("n")))


def start_hourly_messages(stream: DataFrame, root: str, **trigger) -> StreamingQuery:
    return _start_counts(stream, root, _hourly_contributions, **trigger)


MENTION_KEY = ["workspace", "mentioned"]


def start_mention_totals(stream: DataFrame, blocked: list[str], root: str,
                         **trigger) -> StreamingQuery:
    def contributions(rows: DataFrame) -> DataFrame:
        msgs = M.explode_messages(rows)
        return mention_rows(msgs, blocked).groupBy("page_id", *MENTION_KEY).agg(
            F.count(F.lit(1)).alias("n"))

    return _start_counts(stream, root, contributions, **trigger)


# ---------------------------------------------------------------- fetch health

HEALTH_KEY = ["workspace", "window_start"]


def start_fetch_health(stream: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Hourly landing health per workspace, with alerts when failures rise.

    De-duplication of re-landed rows and the windowed counts are Spark's own
    stateful operators (state kept in the checkpoint); each batch's updated
    windows are merged into the output table, and a window whose rate-limit
    or server-error count went up is written to ``alerts``.
    """
    unparsable = (F.col("status") == 200) & ~F.col("parsed")
    rows = (with_doc(stream.dropDuplicates(["page_id"]))
            .select("workspace", utc_hour(F.col("fetched_at")).alias("window_start"),
                    (F.col("status") == 429).cast("int").alias("r429"),
                    (F.col("status") >= 500).cast("int").alias("r5xx"),
                    unparsable.cast("int").alias("bad")))
    counts = rows.groupBy(*HEALTH_KEY).agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("r429").cast("bigint").alias("rate_limited"),
        F.sum("r5xx").cast("bigint").alias("server_errors"),
        F.sum("bad").cast("bigint").alias("unparsable"))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = batch.withColumn("batch_id", F.lit(batch_id))
        before = _read_latest(spark, root, HEALTH_KEY, before=batch_id)
        write_batch(updated, f"{root}/output", batch_id)
        if before is not None:
            prev = before.select(*HEALTH_KEY, F.col("rate_limited").alias("prev_429"),
                                 F.col("server_errors").alias("prev_5xx"))
            joined = updated.join(prev, HEALTH_KEY, "left")
        else:
            joined = updated.withColumn("prev_429", F.lit(None).cast("bigint")) \
                .withColumn("prev_5xx", F.lit(None).cast("bigint"))
        alerts = joined.filter(
            (F.col("rate_limited") > F.coalesce("prev_429", F.lit(0)))
            | (F.col("server_errors") > F.coalesce("prev_5xx", F.lit(0))))
        write_batch(alerts, f"{root}/alerts", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(process).option(
        "checkpointLocation", f"{root}/_checkpoint")
    if trigger.get("processing_time"):
        writer = writer.trigger(processingTime=trigger["processing_time"])
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_fetch_health(spark: SparkSession, root: str) -> DataFrame | None:
    out = _read_latest(spark, root, HEALTH_KEY)
    return None if out is None else out.select(
        *HEALTH_KEY, "responses", "rate_limited", "server_errors", "unparsable")
