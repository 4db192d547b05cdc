"""Calendar helpers: local days of UTC instants and the length of a local day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdant.config import LOCAL_TIME_ZONE


def local_date(ts: Column | str, tz: str = LOCAL_TIME_ZONE) -> Column:
    """Calendar date in ``tz`` of a UTC instant.

    ``convert_timezone`` without a source zone reads the instant itself, so
    the result does not depend on the session time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(None, F.lit(tz), ts))


def local_midnight_utc(d: Column, tz: str = LOCAL_TIME_ZONE) -> Column:
    """UTC wall time (timestamp_ntz) of the local midnight that starts date ``d``."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), d.cast("timestamp_ntz"))


def hours_in_local_day(d: Column | str, tz: str = LOCAL_TIME_ZONE) -> Column:
    """Number of hours in local date ``d``: 23 or 25 on clock-change days."""
    d = F.col(d) if isinstance(d, str) else d
    start = local_midnight_utc(d, tz)
    end = local_midnight_utc(F.date_add(d, 1), tz)
    return F.timestamp_diff("HOUR", start, end).cast("int")
