"""The lasting archive of all workspaces: many tables, published together.

Each run writes its tables to folders of its own and then a manifest, one small file
that appears in one step. Readers follow the newest manifest. A run that breaks off
therefore leaves the archive as it was, and a run over the same pages changes nothing
for them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatframes.operators import directory as D
from chatframes.operators import legacy as L
from chatframes.operators import messages as M
from chatframes.operators import pages as P
from chatframes.operators import sieve as S
from chatframes.operators import team as T
from chatframes.plans.queries import blocked, pages
from chatframes.session import scratch_path

_MANIFEST = "workspace string, table_name string, rows long, run string, version int"
BUCKETS = {"bot_messages": S.bot_messages, "user_attachment_messages": S.user_attachment_messages,
           "file_share_messages": S.file_share_messages, "file_comment_messages": S.file_comment_messages,
           "other_messages": S.other_messages}
TABLES = ("users", "channels", "teams", "emoji", "messages", "legacy_messages", *BUCKETS, "rejected_pages")


class IncompleteTable(Exception):
    """A table doesn't hold as many rows as were written to it."""


def _write(table: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write a table. Returns it as stored, and the number of rows that were written."""
    written = Observation()
    table.observe(written, F.count("*").alias("rows")).write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder), written.get["rows"]


def _check_complete(counts: DataFrame, written: dict[str, int]) -> None:
    """Raise if a table's ``counts`` don't add up to the rows written to it."""
    stored = {r.table_name: r.rows for r in counts.groupBy("table_name").agg(F.sum("rows").alias("rows")).collect()}
    incomplete = [name for name, rows in written.items() if stored.get(name, 0) != rows]
    if incomplete:
        raise IncompleteTable(", ".join(incomplete))


def write_archive(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Build every archive table from the landed pages and publish them at ``path``.

    Returns the manifest: workspace, table_name and rows, for every workspace that any page
    names. ``rejected_pages`` keeps the accepted pages whose body can't be read.
    """
    run = uuid.uuid4().hex
    landed = pages(spark, data_dir)
    chosen_subtypes = blocked(spark, data_dir)
    written = {}

    def store(name: str, table: DataFrame) -> DataFrame:
        stored_table, written[name] = _write(table, f"{path}/{name}/run={run}")
        return stored_table

    tables = {
        "users": D.user_directory_upsert(landed), "channels": D.channel_directory_upsert(landed),
        "teams": T.team_details_load(landed), "emoji": T.workspace_emoji(landed),
        "legacy_messages": L.legacy_history_load(landed), "rejected_pages": P.unparsable_accepted(landed)}
    stored = {name: store(name, table) for name, table in tables.items()}
    # Messages are parsed once; their buckets are built from the stored table.
    history = M.history_messages(landed.filter(F.col("source") == "history_pages"))
    stored["messages"] = store("messages", history.select(*M.K, "page_id", "fetched_at", "msg"))
    messages = M.with_message_fields(stored["messages"])
    stored |= {name: store(name, bucket(messages, chosen_subtypes)) for name, bucket in BUCKETS.items()}

    # Each stored table is read once for both its manifest rows and the check. Only the counts are kept meanwhile.
    counts = reduce(DataFrame.unionByName, [
        table.groupBy("workspace").agg(F.count("*").alias("rows")).withColumn("table_name", F.lit(name))
        for name, table in stored.items()]).persist()
    try:
        _check_complete(counts, written)
        _publish(spark, path, run, landed, counts)
    finally:
        counts.unpersist()
    return archive_manifest(spark, path)


def _publish(spark: SparkSession, path: str, run: str, landed: DataFrame, counts: DataFrame) -> None:
    """Write the manifest of a run, with a row for every workspace and table."""
    every = landed.select("workspace").distinct().select("workspace", F.explode(F.array(*map(F.lit, TABLES))).alias("table_name"))
    version = _manifests(spark, path).agg(F.max("version")).first()[0] or 0
    manifest = every.join(counts, ["workspace", "table_name"], "left").select(
        "workspace", "table_name", F.coalesce("rows", F.lit(0)).alias("rows"), F.lit(run).alias("run"),
        F.lit(version + 1).alias("version"))
    manifest.coalesce(1).write.mode("append").parquet(f"{path}/manifest")


def _manifests(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql.utils import AnalysisException
    try:
        return spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")
    except AnalysisException:
        return spark.createDataFrame([], _MANIFEST)


def _newest(spark: SparkSession, path: str) -> DataFrame:
    every = _manifests(spark, path)
    return every.filter(F.col("version") == (every.agg(F.max("version")).first()[0] or 0))


def archive_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Rows per workspace and table of the published archive."""
    return _newest(spark, path).select("workspace", "table_name", "rows")


def read_archive(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One table of the published archive."""
    return spark.read.parquet(f"{path}/{table}/run={_newest(spark, path).first()['run']}")


def workspace_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive to a fresh folder under the checkpoint folder and return its manifest."""
    return write_archive(spark, data_dir, scratch_path(spark, "archive"))
