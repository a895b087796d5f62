"""UTC calendar parts of instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_HOUR = 3600


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """The instant truncated to its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / F.lit(_SECONDS_PER_HOUR)) * _SECONDS_PER_HOUR)
