"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message times are strings of decimal seconds with up to six fraction digits.
TS_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,6})?\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def ts_to_timestamp(ts: Column) -> Column:
    """Exact instant of a ``seconds.micros`` string, null when it is not one."""
    micros = F.try_multiply(ts.try_cast("decimal(20,6)"), F.lit(1_000_000))
    return F.when(ts.rlike(TS_PATTERN),
                  F.timestamp_micros(micros.try_cast("bigint")))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        F.floor(micros / F.lit(MICROS_PER_HOUR)).cast("bigint") * F.lit(MICROS_PER_HOUR))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def iso_utc(ts: Column) -> Column:
    """ISO 8601 text in UTC with microseconds and a trailing Z."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts)
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
