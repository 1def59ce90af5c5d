"""Record selection: projection, time range, task, previous hour and the record cap.

Range bounds are literal timestamps compared with ``createTime`` itself, so Parquet scans
receive them as pushed filters and skip row groups outside the range.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.functions.timekeys import previous_hour_range, utc_timestamp

Instant = str | _dt.datetime


def project_fields(records: DataFrame) -> DataFrame:
    """Keep only the fields the reports read: createTime, task and result."""
    return records.select("createTime", "task", "result")


def time_range(
    records: DataFrame, start: Instant, end: Instant, column: str = "createTime"
) -> DataFrame:
    """Rows with ``start <= column < end``; a null time never qualifies."""
    c = F.col(column)
    return records.where((c >= F.lit(utc_timestamp(start))) & (c < F.lit(utc_timestamp(end))))


def for_task(records: DataFrame, task: str) -> DataFrame:
    """Rows whose task equals ``task`` exactly: case and blanks count, null never matches."""
    return records.where(F.col("task") == F.lit(task))


def wrong_clock(max_days: int = 30) -> Column:
    """Whether a record was seen after it was stored, or stored more than ``max_days`` after."""
    seen, stored = F.col("createTime"), F.col("storeTime")
    too_old = F.unix_micros(stored) - F.unix_micros(seen) > F.lit(max_days * 86_400 * 1_000_000)
    return (seen > stored) | too_old


def with_time(records: DataFrame, column: str = "createTime") -> DataFrame:
    """Rows with a non-null time."""
    return records.where(F.col(column).isNotNull())


def previous_hour(records: DataFrame, as_of: Instant, lag_hours: int = 8) -> DataFrame:
    """Rows of the last whole hour ending at or before ``as_of - lag_hours``."""
    start, end = previous_hour_range(as_of, lag_hours)
    return time_range(records, start, end)


def limit_records(records: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows, earliest first.

    Order: createTime, record_id, storeTime, result, nulls first, text in binary order.
    Planned as a per-partition top-n and a merge of n rows per partition.
    """
    order = [
        F.col(c).asc_nulls_first()
        for c in ("createTime", "record_id", "storeTime", "result")
        if c in records.columns
    ]
    return records.orderBy(*order).limit(n)
