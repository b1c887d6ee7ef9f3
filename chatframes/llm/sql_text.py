"""Column expressions over the words of a text, evaluated inside Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; one empty word if there are none."""
    return F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE)), r"[\x20\x09-\x0D]+")


def shingle_hashes(parts: Column, size: int) -> Column:
    """A hash of every run of ``size`` words; fewer words make one run."""
    return let(parts, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])))
