"""Durable stores of page records that are merged run by run.

A store keeps one row for each page request: the response accepted so far and
the records decoded from it. A better response in a later run takes its
place, together with its records. What a store holds therefore depends on the pages that
were merged, and not on their order or on how they were split into runs.

Rows are dealt into buckets by fetch target. A merge writes only the buckets that change,
each run in folders of its own, and then publishes a manifest that names the
run to read for every bucket. The manifest is one small file that appears in one step, so readers
see a merge wholly or not at all, and a run that breaks off leaves the store as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chatframes.operators.pages import REQUEST, TARGET, first_responses, rows_of
from chatframes.operators.records import latest_per_key
from chatframes.session import checkpoint_root

BUCKETS = 256


class StoreKind(NamedTuple):
    """What a store keeps: how page rows decode, and which record of a key is current.

    ``decode`` takes page rows and returns records with page_id and the columns of
    ``key`` and ``order``; the record with the largest ``order`` counts.
    """
    decode: Callable[[DataFrame], DataFrame]
    key: list[str]
    order: list[str]


def _manifest(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """The newest manifest's version, and the run to read for each bucket."""
    try:
        every = spark.read.schema("bucket int, run string, version int").parquet(f"{path}/manifest")
    except AnalysisException:
        return 0, {}
    newest = every.agg(F.max("version")).first()[0] or 0
    return newest, {r.bucket: r.run for r in every.filter(F.col("version") == newest).collect()}


def _pages(spark: SparkSession, path: str, runs: dict[int, str]) -> DataFrame:
    """Stored pages of the given buckets. Partition pruning skips everything else."""
    live = F.lit(False)
    for run in sorted(set(runs.values())):
        live |= (F.col("run") == run) & F.col("bucket").isin([b for b, r in runs.items() if r == run])
    return spark.read.parquet(f"{path}/pages").filter(live).drop("run")


def current(spark: SparkSession, path: str, kind: StoreKind) -> DataFrame | None:
    """The current record of every key, or None for a store that does not exist yet."""
    runs = _manifest(spark, path)[1]
    if not runs:
        return None
    pages = _pages(spark, path, runs)
    # A page whose cursor repeats that of an earlier page of its pull doesn't count.
    looped = (pages.filter(F.col("cursor") != "").groupBy(*TARGET, "cursor")
              .agg(F.min("page_no").alias("first_no"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    rows = (pages.join(looped, [*TARGET, "cursor"], "left")
            .filter(F.col("first_no").isNull() | (F.col("page_no") == F.col("first_no")))
            .select(F.inline("records")))
    return latest_per_key(rows, kind.key, kind.order)


def merge(pages: DataFrame, path: str, kind: StoreKind) -> DataFrame:
    """Merge landed pages of one source into the store at ``path``; returns its current records.

    Pages that the store already has, or has a better response for, are neither
    decoded nor written again.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    version, runs = _manifest(spark, path)
    better = first_responses(pages)
    if runs:
        had = _pages(spark, path, runs).select(*REQUEST, F.struct("fetched_at", "page_id").alias("had"))
        better = better.join(had, REQUEST, "left").filter(
            F.col("had").isNull() | (F.struct("fetched_at", "page_id") < F.col("had"))).drop("had")
    better = better.withColumn("bucket", F.pmod(F.xxhash64(*TARGET), F.lit(BUCKETS)).cast("int")).checkpoint()
    touched = [r.bucket for r in better.select("bucket").distinct().collect()]
    if touched:
        records = kind.decode(rows_of(pages.filter(F.col("status") == 200), better))
        of_page = records.groupBy("page_id").agg(F.collect_list(F.struct(*records.columns)).alias("records"))
        merged = better.join(of_page, "page_id", "left").select(*REQUEST, "fetched_at", "page_id", "cursor", "bucket", "records")
        if old := {b: runs[b] for b in touched if b in runs}:
            merged = merged.unionByName(_pages(spark, path, old).join(better, REQUEST, "left_anti"))
        run = uuid.uuid4().hex
        merged.withColumn("run", F.lit(run)).repartition("bucket").write.mode("append").partitionBy(
            "run", "bucket").parquet(f"{path}/pages")
        runs |= dict.fromkeys(touched, run)
        spark.createDataFrame([(b, r, version + 1) for b, r in sorted(runs.items())], "bucket int, run string, version int") \
            .coalesce(1).write.mode("append").parquet(f"{path}/manifest")
    return current(spark, path, kind)
