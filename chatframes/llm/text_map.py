"""Row-wise work on whole texts in Arrow batches, and hashes of word windows.

Words are runs of characters other than ASCII white space, which is how
``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

_MASK = (1 << 64) - 1
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def text_bytes(column: str | Column = "text") -> Column:
    """The UTF-8 bytes of a text; null reads as empty."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text, F.lit("")).cast("binary")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as make it differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(df: DataFrame, keep: list[str], fn: Callable[[bytes], tuple],
              columns: str, text: str = "text") -> DataFrame:
    """``keep`` columns of every row, followed by what ``fn`` returns for its text.

    ``columns`` declares the fields of that tuple, as in a DDL string.
    """
    added = _parse_datatype_string(columns)
    schema = StructType([StructField(k, df.schema[k].dataType) for k in keep] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        types = [to_arrow_type(f.dataType) for f in added.fields]
        for batch in batches:
            rows = [fn(x.as_py()) for x in batch.column(len(keep))]
            made = list(zip(*rows)) if rows else [[] for _ in types]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *(pa.array(c, t) for c, t in zip(made, types))],
                names=schema.names)

    return df.select(*keep, text_bytes(text).alias("_text")).mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 16) * 5 // 4, base & _MASK, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def _ranges(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each range, from prefix sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), out=sums[1:])
    inverse = _power(pow(base, -1, 1 << 64), len(values) + 1)
    return (sums[ends] - sums[starts]) * inverse[starts]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.append(0, ends[:-1] + 1)
    return mix(_ranges(_BYTE_VALUES[data], _BYTE_BASE, starts, ends))


def window_hashes(hashes: np.ndarray, size: int, family: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words; families are independent."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    starts = np.arange(count)
    values = hashes if family == 0 else mix(hashes + np.uint64(family))
    return mix(_ranges(values, _WORD_BASES[family], starts, starts + size))


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` words lie in a window of ``size`` words at ``starts``."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + size, length), -1)
    return np.cumsum(edges[:-1]) > 0
