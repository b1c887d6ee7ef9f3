"""Contiguous shards of nearly equal size, from global prefix sums.

Rows are range-partitioned, and each partition reports one total. The totals'
running sum gives every partition its offset, and with the running sum inside
the partition every row gets its global offset. Cutting at equal targets then
needs no row to be seen together with rows of another partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatframes.session import checkpoint_root


def balanced_shards(df: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    Rows keep the order of the ``order`` columns across shards. A row goes to
    the shard in which its middle byte falls, so a shard's size differs from
    the target by less than its largest row. ``size`` must be positive; a null
    size counts as 1. Nulls in ``order`` come first, and rows equal in all of
    it may take each other's place. Names that clash with the added columns
    are replaced. The partitioned rows are checkpointed, because range bounds
    are sampled and must not change between the two times they are read.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.struct(*df.columns).alias("row"))
    keys = [F.col(f"row.{name}") for name in order]
    rows = rows.repartitionByRange(*keys).select(
        "row", F.spark_partition_id().alias("part"),
        F.coalesce(F.col(f"row.{size}"), F.lit(1)).cast("long").alias("bytes")).checkpoint()

    # One row per partition: small whatever the input.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("bytes").alias("b"), F.count("*").alias("n"))
    offsets = parts.select("part", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                           F.sum("b").over(Window.partitionBy()).alias("total"))

    inside = Window.partitionBy("part").orderBy(*keys)
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("bytes_before") + F.sum("bytes").over(running)
    middle = 2 * end - F.col("bytes")
    placed = rows.join(F.broadcast(offsets), "part").select(
        "row", (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
        F.floor(middle.cast("decimal(38,0)") * shards / (2 * F.col("total"))).cast("int").alias("shard"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        *[F.col(f"row.`{c}`").alias(c) for c in df.columns if c not in ("shard", "slot")],
        "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write whole documents as one folder per shard, cut by the bytes of their texts."""
    sized = docs.withColumn("text_bytes", F.octet_length(F.coalesce("text", F.lit(""))) + 1)
    balanced_shards(sized, ["doc_id"], "text_bytes", shards).write.partitionBy("shard").parquet(path)
