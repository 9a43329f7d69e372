"""UTC calendar helpers that do not depend on the session time zone.

Dates are derived from epoch microseconds, so a month or day
boundary is the same in every session, whatever ``spark.sql.session.timeZone``
says."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month, as a date."""
    return F.trunc(utc_date(ts), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Exact elapsed seconds (microsecond precision) from start to end."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000.0
