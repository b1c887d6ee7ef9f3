"""Groups too large for one task, cut into blocks that are compared pair by pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with equal values in the first ``keys`` columns, which come sorted."""
    held, held_key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[:keys]])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            key = tuple(values[:, a].tolist())
            if held and key != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            held_key = key
    if held:
        yield pa.Table.from_batches(held)


def block_pairs(rows: DataFrame, group: str, size: Column, block: int, own: bool) -> DataFrame:
    """Send each row to every pair of blocks of its group that needs it.

    Groups of up to ``block`` rows stay whole. Larger ones are dealt into
    blocks by hash; ``own`` adds the pairs of a block with itself.
    """
    blocks = F.ceil(size / block).cast("int")
    rows = rows.withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    if not own:
        rows = rows.filter((F.col("blocks") == 1) | (F.col("other") != F.col("block")))
    pair = [group, "low", "high"]
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    rest = [c for c in rows.columns if c not in (*pair, "blocks", "other")]
    return rows.select(*pair, *rest).repartition(*pair).sortWithinPartitions(*pair)
