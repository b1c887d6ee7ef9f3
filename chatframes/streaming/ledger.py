"""Incremental processing of landing pages with exact de-duplication.

Pages land in any order, more than once, and weeks late.  A micro-batch
processes only responses that could still be the accepted answer to their
page request: a response is skipped when an earlier-landed (or equal)
response to the same request was already processed.  Every processed
response is recorded in a ledger, one folder per batch id, and every job
writes its per-page results tagged with ``page_id`` into its own folder per
batch id.  Folders are overwritten when a batch is replayed after a restart,
so output is exactly-once.

Readers resolve the final answer with the accepted-page rule over the
ledger (earliest response per request, repeated cursors dropped) and keep
only results of the chosen responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from chatframes.functions.json_fields import with_doc
from chatframes.operators.pages import REQUEST, chosen_pages, first_responses, rows_of


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All per-batch folders under ``path`` (``batch_id=N``), optionally only N < before."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def write_buckets(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows like :func:`write_batch`, in a folder for each ``bucket``.

    The rows of a bucket are brought together first. Otherwise every task would write a
    file for every bucket. A bucket that is very large is still split among tasks.
    """
    (df.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket")
     .parquet(f"{path}/batch_id={batch_id}"))


class PageLedger:
    """The record of processed page responses under ``root/pages``."""

    def __init__(self, root: str, buckets: int = 256):
        self.root = root.rstrip("/")
        self.path = f"{self.root}/pages"
        self.buckets = buckets

    def bucket(self):
        """Hash bucket of a fetch target; the ledger is partitioned by it so a
        batch reads back only the buckets of the targets it touches."""
        return F.pmod(F.xxhash64("source", "workspace", "channel_id"),
                      F.lit(self.buckets)).cast("int")

    def admit(self, batch: DataFrame, batch_id: int, parsed: bool = False) -> DataFrame:
        """Responses of this batch that need processing; records them.

        ``batch`` is a micro-batch of landed rows in the unified page layout.
        Returns the admitted rows with their body, one per page request. They are
        chosen by narrow columns, and their bodies are read again where they lie
        (see :func:`rows_of`), neither shuffled nor kept. With ``parsed``, the record also
        says which bodies are JSON objects, for which each body is parsed.
        """
        spark = batch.sparkSession
        ok = batch.filter(F.col("status") == 200)
        first = (first_responses(ok).dropna(subset=[*REQUEST, "page_id"])
                 .withColumn("bucket", self.bucket()))
        prior = read_batches(spark, self.path, before=batch_id)
        if prior is not None:
            # The bucket list is bounded by the bucket count, so it is safe
            # to bring to the driver and prune the ledger scan with it.
            touched = [r["bucket"] for r in first.select("bucket").distinct().collect()]
            seen = (prior.filter(F.col("bucket").isin(touched))
                    .groupBy(*REQUEST, "bucket")
                    .agg(F.min(F.struct("fetched_at", "page_id")).alias("p")))
            first = (first.join(seen, REQUEST + ["bucket"], "left")
                     .filter(F.col("p").isNull()
                             | (F.struct("fetched_at", "page_id") < F.col("p")))
                     .drop("p"))
        record = first
        if parsed:
            record = with_doc(rows_of(ok, first)).select(
                *[c for c in first.columns if c != "bucket"], "parsed", self.bucket().alias("bucket"))
        write_buckets(record, self.path, batch_id)
        return rows_of(ok, self._admitted(spark, batch_id, record.schema))

    def _admitted(self, spark: SparkSession, batch_id: int, schema: StructType | None = None) -> DataFrame:
        """What the ledger has of one batch, which may be nothing."""
        return spark.read.schema(schema or "bucket int").parquet(f"{self.path}/batch_id={batch_id}")

    def touched(self, spark: SparkSession, batch_id: int) -> list[int]:
        """The buckets that got new pages in a batch, at most one for each bucket of the ledger."""
        return [r.bucket for r in self._admitted(spark, batch_id).select("bucket").distinct().collect()]

    def chosen(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame | None:
        """The accepted page set over everything processed so far, or that of some buckets."""
        recorded = read_batches(spark, self.path)
        if recorded is None:
            return None
        if buckets is not None:
            recorded = recorded.filter(F.col("bucket").isin(buckets))
        recorded = recorded.drop("bucket", "place")
        pages = recorded.withColumn("status", F.lit(200))
        chosen = chosen_pages(pages).select("source", "page_id")
        return recorded.join(chosen, ["source", "page_id"], "left_semi").drop("batch_id")

    def resolve(self, spark: SparkSession, results: DataFrame, buckets: list[int] | None = None) -> DataFrame:
        """Keep only results (tagged with ``page_id``) of accepted responses."""
        chosen = self.chosen(spark, buckets)
        if chosen is None:
            return results.limit(0)
        return results.join(chosen.select("page_id").distinct(), "page_id", "left_semi")
