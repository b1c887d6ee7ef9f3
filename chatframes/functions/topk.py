"""Top-k per group with ties, safe for hot groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group: list[str], score: str, k: int,
                    row_key: list[str], salt_buckets: int = 16) -> DataFrame:
    """Rows whose rank (1 + rows in the group with a strictly larger score) is <= k.

    A hot group is first split into ``salt_buckets`` sub-groups by a hash of
    ``row_key``; each sub-group keeps its own top k with ties, which always
    contains the group's true top k, so the final ranking sorts only those
    candidates.  Adds a ``rank`` column.
    """
    salt = F.abs(F.xxhash64(*row_key)) % F.lit(salt_buckets)
    local = Window.partitionBy(*group, "_salt").orderBy(F.col(score).desc())
    candidates = (df.withColumn("_salt", salt)
                  .withColumn("_r", F.rank().over(local))
                  .filter(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*group).orderBy(F.col(score).desc())
    return (candidates.withColumn("rank", F.rank().over(final).cast("int"))
            .filter(F.col("rank") <= k))
