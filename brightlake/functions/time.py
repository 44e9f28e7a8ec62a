"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
_ONE_MICRO = __import__("datetime").timedelta(microseconds=1)


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight(d: Column | str) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_c(d)).cast("long") * F.lit(MICROS_PER_DAY))


def utc_instant(text: str) -> Column:
    """A literal UTC instant from ISO text such as '2025-03-01' or '2025-03-01 12:00:00'."""
    dt = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    micros = (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // _ONE_MICRO
    return F.timestamp_micros(F.lit(micros))


def micros_between(later, earlier) -> Column:
    return F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
