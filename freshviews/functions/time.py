"""UTC time buckets computed from epoch microseconds.

They do not depend on the session time zone, so a job gives the same days,
hours and minutes whatever zone the cluster's session is set to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
# First and last millisecond of the years 1 to 9999.
MIN_EPOCH_MS, MAX_EPOCH_MS = -62_135_596_800_000, 253_402_300_799_999


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC (null stays null)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` length holding the instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds (UTC) to a timestamp; null outside the years 1 to 9999."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    valid = F.when(ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS)), ms)
    return F.timestamp_millis(valid)


def utc_instant(text: str) -> Column:
    """A literal instant from ``YYYY-MM-DD[ HH:MM[:SS]]`` read as UTC, whatever the session zone."""
    when = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    micros = int(when.timestamp()) * MICROS_PER_SECOND + when.microsecond
    return F.timestamp_micros(F.lit(micros))
