"""Read landed response pages with a declared schema.

A landed page row is one HTTP response as it was stored: the request that
produced it (workspace, optional channel, page number, cursor), the HTTP
status, the landing time and the raw JSON body.  Nothing is inferred; the
schema is fixed so a bad file fails loudly instead of changing types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Page tables and whether their rows carry a channel id.
PAGE_TABLES = {
    "history_pages": True,
    "legacy_pages": True,
    "channel_pages": False,
    "user_pages": False,
    "team_pages": False,
    "emoji_pages": False,
}

CHANNEL_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("workspace", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("cursor", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

WORKSPACE_PAGE_SCHEMA = T.StructType(
    [f for f in CHANNEL_PAGE_SCHEMA.fields if f.name != "channel_id"])

REPLY_PAGE_SCHEMA = T.StructType([*CHANNEL_PAGE_SCHEMA.fields, T.StructField("thread_ts", T.StringType())])

BLOCKED_SUBTYPES_SCHEMA = T.StructType([
    T.StructField("subtype", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

# Column order of the unified page table used by every page job. Tables read from
# files have ``place`` as well.
PAGE_COLUMNS = ["source", "page_id", "workspace", "channel_id", "page_no",
                "cursor", "status", "fetched_at", "body"]


def table_path(data_dir: str, name: str) -> str:
    """Location of one table under a folder of parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def page_schema(source: str) -> T.StructType:
    return CHANNEL_PAGE_SCHEMA if PAGE_TABLES.get(source) else WORKSPACE_PAGE_SCHEMA


def read_page_table(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read one page table and give it the unified page layout.

    ``source`` names the endpoint table; tables without a channel get
    ``channel_id = ""`` so every page has a (source, workspace, channel_id)
    fetch target. ``place`` says where each row lies, so that jobs can choose
    rows by narrow columns and find their bodies again without shuffling them.
    """
    return to_unified(with_places(spark.read.schema(page_schema(source)).parquet(path)), source)


def with_places(files: DataFrame) -> DataFrame:
    """Add ``place``, where each row of a table or stream of files lies."""
    return files.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                      F.col("_metadata.row_index").alias("row")).alias("place"))


def read_reply_pages(spark: SparkSession, path: str) -> DataFrame:
    """Thread-replies pages in unified layout.

    A pull's target is a thread, so ``channel_id`` holds the channel and the
    thread's time; ``thread_of_target`` takes them apart.
    """
    df = with_places(spark.read.schema(REPLY_PAGE_SCHEMA).parquet(path))
    return to_unified(df.withColumn("channel_id", F.concat("channel_id", F.lit("/"), "thread_ts")), "reply_pages")


def thread_of_target(target: Column) -> tuple[Column, Column]:
    """Channel id and thread time of a thread's fetch target."""
    channel = F.substring_index(target, "/", 1)
    return channel, F.substr(target, F.length(channel) + 2)


def to_unified(df: DataFrame, source: str) -> DataFrame:
    """Add ``source`` and a non-null ``channel_id`` to a raw page DataFrame."""
    channel = (F.coalesce(F.col("channel_id"), F.lit(""))
               if "channel_id" in df.columns else F.lit(""))
    return df.select(
        F.lit(source).alias("source"), "page_id", "workspace",
        channel.alias("channel_id"), "page_no", "cursor", "status",
        "fetched_at", "body", *[c for c in ("place",) if c in df.columns])


def read_pages(spark: SparkSession, data_dir: str,
               sources: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Union of the named page tables (all six by default) in unified layout."""
    names = list(sources) if sources else list(PAGE_TABLES)
    frames = [read_page_table(spark, table_path(data_dir, s), s) for s in names]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_blocked_subtypes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCKED_SUBTYPES_SCHEMA).parquet(path)


def blocked_set(blocked: DataFrame, list_name: str | None = None) -> list[str]:
    """The blocked subtypes as a sorted Python list.

    Entries are stripped of all surrounding white space and de-duplicated;
    case is kept. The list is configuration, a handful of values whatever the
    landing's size, and is inlined into plans as a literal ``IN`` list.
    """
    df = blocked if list_name is None else blocked.filter(F.col("list_name") == list_name)
    stripped = F.regexp_replace("subtype", r"(?U)\A\s+|\s+\z", "")
    values = df.select(stripped.alias("s")).filter(F.col("s").isNotNull()).distinct().collect()
    return sorted(r["s"] for r in values)


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed history pages with the fixed schema and describe each body.

    Every input row is kept, duplicates included.  ``doc_kind`` is the JSON
    kind of the parsed body (null when the body is missing or invalid), and
    ``payload_size`` the length of a top-level ``messages`` array.
    """
    from chatframes.functions.json_fields import json_kind, with_doc

    df = with_doc(spark.read.schema(CHANNEL_PAGE_SCHEMA).parquet(path))
    doc = F.col("doc")
    return df.select(
        *CHANNEL_PAGE_SCHEMA.fieldNames(),
        json_kind(doc, F.col("body")).alias("doc_kind"),
        F.size(F.try_variant_get(doc, "$.messages", "array<variant>"))
        .cast("int").alias("payload_size_raw"),
    ).withColumn(
        "payload_size",
        F.when(F.col("payload_size_raw") >= 0, F.col("payload_size_raw")),
    ).drop("payload_size_raw")


def read_body_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Responses landed as one JSON file each, in the unified page layout.

    Files are laid out as ``.../workspace=<w>/channel_id=<c>/page_no=<n>/<file>``
    (``channel_id`` optional) and discovered as partitions.  The file name
    is the landing id, its modification time the landing time, and every
    file is taken as a status-200 response; unreadable JSON gives a page that
    parses to nothing, like a truncated body in a page table.
    """
    raw = (spark.read.text(path, wholetext=True).select("*", F.col("_metadata.file_name").alias("_name"),
                              F.col("_metadata.file_modification_time").alias("_mtime")))
    channel = F.col("channel_id").cast("string") if "channel_id" in raw.columns else F.lit("")
    page_id = F.abs(F.xxhash64(F.lit(source), "_name"))
    return raw.select(
        F.lit(source).alias("source"), page_id.alias("page_id"),
        F.col("workspace").cast("string").alias("workspace"), channel.alias("channel_id"),
        F.col("page_no").cast("int").alias("page_no"), F.lit("").alias("cursor"),
        F.lit(200).alias("status"), F.col("_mtime").alias("fetched_at"),
        F.col("value").alias("body"))
