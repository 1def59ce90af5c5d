"""Report keys and hour arithmetic on the epoch, independent of the session time zone.

Reports are keyed by UTC day and hour (or by a fixed offset such as the sites' UTC+8).
The keys come from integer arithmetic on microseconds since the epoch, so they do not
depend on ``spark.sql.session.timeZone`` and group on a single long before any text is
built.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity, exact for longs."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def utc_timestamp(value: str | _dt.datetime) -> _dt.datetime:
    """A timezone-aware UTC datetime from ``'YYYY-MM-DD HH:MM:SS'`` text or a datetime.

    Naive values are read as UTC, so a literal means the same instant in every session.
    """
    if isinstance(value, str):
        text = value.strip().removesuffix("UTC").removesuffix("Z").strip()
        value = _dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def hour_number(ts: Column | str, offset_hours: int = 0) -> Column:
    """Whole hours since the epoch (UTC, shifted by ``offset_hours``) of a timestamp."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * MICROS_PER_HOUR)
    return floor_div(micros, MICROS_PER_HOUR)


def hour_start(hour: Column | str) -> Column:
    """The timestamp at which an hour number begins."""
    return F.timestamp_micros(_col(hour) * F.lit(MICROS_PER_HOUR))


def day_key(hour: Column | str) -> Column:
    """Report day ``yyyy-MM-dd`` of an hour number."""
    return F.date_from_unix_date(floor_div(_col(hour), 24)).cast("string")


def hour_key(hour: Column | str) -> Column:
    """Report hour of an hour number: a space and two digits, such as ``' 08'``."""
    return F.concat(F.lit(" "), F.lpad(F.pmod(_col(hour), F.lit(24)).cast("string"), 2, "0"))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_time(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, whole seconds (fractions dropped, not rounded)."""
    seconds = floor_div(F.unix_micros(_col(ts)), MICROS_PER_SECOND)
    of_day = F.pmod(seconds, F.lit(86_400))
    day = F.date_from_unix_date(floor_div(seconds, 86_400)).cast("string")
    hh = floor_div(of_day, 3_600)
    mm = floor_div(F.pmod(of_day, F.lit(3_600)), 60)
    ss = F.pmod(of_day, F.lit(60))
    return F.concat(day, F.lit(" "), _two(hh), F.lit(":"), _two(mm), F.lit(":"), _two(ss))


def hour_bounds(as_of: Column | str, lag_hours: int = 8) -> tuple[Column, Column]:
    """Start and end of the hour an hourly run at ``as_of`` reads.

    The end is ``as_of - lag`` truncated down to the whole UTC hour; the start is one hour
    earlier.
    """
    micros = F.unix_micros(_col(as_of)) - F.lit(lag_hours * MICROS_PER_HOUR)
    end_hour = floor_div(micros, MICROS_PER_HOUR)
    return hour_start(end_hour - F.lit(1)), hour_start(end_hour)


def previous_hour_range(
    as_of: str | _dt.datetime, lag_hours: int = 8
) -> tuple[_dt.datetime, _dt.datetime]:
    """``hour_bounds`` for one literal ``as_of``, computed once so the scan can use it."""
    t = utc_timestamp(as_of) - _dt.timedelta(hours=lag_hours)
    end = t.replace(minute=0, second=0, microsecond=0)
    return end - _dt.timedelta(hours=1), end
