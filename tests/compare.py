"""Helpers to compare a Spark result with rows from elsewhere as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import numpy as np


def norm(value):
    """A hashable, engine-independent form of one cell."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, bool):
        return value
    return value


def json_norm(text):
    """A JSON text as a canonical value (key order and number spelling free)."""
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)


def spark_rows(df, columns, json_columns=()):
    rows = df.select(*columns).collect()
    return [tuple(json_norm(r[c]) if c in json_columns else norm(r[c]) for c in columns)
            for r in rows]


def duck_rows(con, sql, columns, json_columns=()):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out.append(tuple(json_norm(d[c]) if c in json_columns else norm(d[c]) for c in columns))
    return out


def assert_same_rows(actual, expected, label=""):
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
            f"missing (first 5): {missing}\nextra (first 5): {extra}")
