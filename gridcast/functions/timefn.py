"""Time parsing and local-time helpers.

All instants are ``TimestampType`` in a UTC session. Local wall times are
obtained with ``from_utc_timestamp`` and mapped back with
``to_utc_timestamp``, so any Java zone id (fixed offset or region) works.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridcast.config import LOCAL_ZONE, OFFSET_TIME_PATTERNS


def pin_utc(spark: SparkSession) -> SparkSession:
    """Calendar parts and labels are computed in the session zone; pin it to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def parse_offset_time(text: Column, patterns=OFFSET_TIME_PATTERNS) -> Column:
    """Offset-bearing text (trimmed) to an instant; NULL when no pattern matches."""
    t = F.trim(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(p)) for p in patterns])


def parse_local_wall(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local wall time text without offset ('2026-04-16T05:00') to a UTC instant."""
    return F.to_utc_timestamp(F.try_to_timestamp(F.trim(text)), zone)


def local_wall(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """The local wall clock of an instant (as a timestamp rendered in UTC)."""
    return F.from_utc_timestamp(ts, zone)


def local_date(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    return F.to_date(local_wall(ts, zone))


def local_hour(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    return F.hour(local_wall(ts, zone))


def local_weekday(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Monday 0 to Sunday 6, in local time."""
    return F.weekday(local_wall(ts, zone))


def local_midnight(day: str | dt.date | Column, zone: str = LOCAL_ZONE) -> Column:
    """UTC instant of local midnight starting ``day``."""
    d = day if isinstance(day, Column) else F.lit(str(day)).cast("date")
    return F.to_utc_timestamp(d.cast("timestamp"), zone)


def local_day_bounds(day, zone: str = LOCAL_ZONE) -> tuple[Column, Column]:
    """[start, end) of a local calendar day as UTC instants (handles 23/25h days)."""
    d = F.lit(str(day)).cast("date")
    return local_midnight(d, zone), local_midnight(F.date_add(d, 1), zone)


def in_local_day(ts: Column, day, zone: str = LOCAL_ZONE) -> Column:
    lo, hi = local_day_bounds(day, zone)
    return (ts >= lo) & (ts < hi)


def hours_between(lo: Column, hi: Column) -> Column:
    """Whole hours from ``lo`` to ``hi``."""
    return F.floor((F.unix_micros(hi) - F.unix_micros(lo)) / F.lit(3_600_000_000)).cast("long")


def weekday_of(day: str) -> int:
    return dt.date.fromisoformat(str(day)).weekday()
