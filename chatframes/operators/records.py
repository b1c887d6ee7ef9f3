"""Shared pieces for decoding arrays of records out of page bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatframes.functions import json_fields as J

ON_ERROR_MODES = ("drop_record", "flag", "drop_page")


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check that fails, or null when all pass."""
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
                        for name, ok in checks], F.lit(None).cast("string"))


def explode_objects(pages: DataFrame, items: Column, keys: list[str]) -> DataFrame:
    """One row per JSON-object element of ``items``: keys, pos, rec (VARIANT).

    A null ``items`` yields no rows, so callers pass ``when(page_ok, array)``
    instead of filtering first; a filter on parsed values would be pushed
    below the parse and repeat it.
    """
    return (pages.select(*keys, F.posexplode(items).alias("pos", "rec"))
            .filter(J.is_object(F.col("rec"))))


def apply_on_error(records: DataFrame, page_key: list[str], mode: str) -> DataFrame:
    """Handle records whose ``error`` column is set.

    ``drop_record`` keeps the valid records, ``flag`` keeps everything with
    the error column, and ``drop_page`` drops every record of a page that
    holds an invalid one.  A page is bounded by the API page size, so the
    per-page window is small.
    """
    if mode not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    if mode == "flag":
        return records
    if mode == "drop_record":
        return records.filter(F.col("error").isNull())
    bad = F.max(F.col("error").isNotNull().cast("int")).over(Window.partitionBy(*page_key))
    return records.withColumn("_bad", bad).filter(F.col("_bad") == 0).drop("_bad")


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple.

    Written as an aggregation so it gets map-side partial aggregation and a
    hot key does not pile up in one window partition.
    """
    payload = [c for c in df.columns if c not in key]
    winner = F.max_by(F.struct(*payload), F.struct(*order))
    return df.groupBy(*key).agg(winner.alias("_w")).select(*key, "_w.*")
