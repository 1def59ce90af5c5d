"""Hourly totals and shares, and their roll-ups.

Totals group on one long, the hour number since the epoch, and turn it into the report's
day and hour text only after aggregating. Each task therefore shuffles at most one partial
row per hour, however many records an hour holds, and no hour can skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.functions.shares import zero_safe_share
from ridership.operators import decode as dec
from ridership.functions.timekeys import day_key, hour_key, hour_number
from ridership.specs import AGE, GENDER, ReportSpec

HOUR = "hour"
#: Columns of both reports side by side, after the keys.
SIDE_BY_SIDE = ["gender_people", "age_people", *[f.share for f in (*GENDER.fields, *AGE.fields)]]


def _sums(spec: ReportSpec) -> list[Column]:
    sums = [F.sum(f.name).alias(f.total) for f in spec.fields]
    people = F.sum("peopleNum").alias("peopleNum")
    return [people] + sums if spec.people_first else sums + [people]


def with_report_keys(df: DataFrame, hour: str = HOUR) -> DataFrame:
    """Add ``time_day`` and ``time_hour`` from an hour number column."""
    return df.withColumns({"time_day": day_key(hour), "time_hour": hour_key(hour)})


def hourly_sums(
    obs: DataFrame, spec: ReportSpec, by: tuple[str, ...] = (), offset_hours: int = 0
) -> DataFrame:
    """Sums of every count per hour number (and the extra ``by`` columns).

    ``obs`` holds observations, or decoded rows with a ``valid`` column whose malformed
    rows carry null counts; an hour with no valid row then gives no row. Columns: ``by``,
    ``hour``, then the totals of ``spec``.
    """
    hour = hour_number("createTime", offset_hours).alias(HOUR)
    if "valid" not in obs.columns:
        return obs.groupBy(*by, hour).agg(*_sums(spec))
    sums = obs.groupBy(*by, hour).agg(*_sums(spec), F.count_if("valid").alias("_usable"))
    return sums.where(F.col("_usable") > 0).drop("_usable")


def hourly_totals(
    obs: DataFrame, spec: ReportSpec, by: tuple[str, ...] = (), offset_hours: int = 0
) -> DataFrame:
    """Totals per (day, hour): time_day, time_hour and the sums, in the spec's order."""
    sums = hourly_sums(obs, spec, by, offset_hours)
    return with_report_keys(sums).select(*by, *spec.total_columns)


def shares_of(totals: DataFrame, spec: ReportSpec, keys: tuple[str, ...]) -> DataFrame:
    """Report columns from totals: peopleNum, the counts if the report keeps them, shares."""
    counts = [F.col(f.total) for f in spec.fields] if spec.report_counts else []
    shares = [zero_safe_share(f.total, "peopleNum").alias(f.share) for f in spec.fields]
    return totals.select(*keys, F.col("peopleNum"), *counts, *shares)


def hourly_shares(totals: DataFrame, spec: ReportSpec, by: tuple[str, ...] = ()) -> DataFrame:
    """The report: per (day, hour) the total, counts for gender, and rounded shares."""
    return shares_of(totals, spec, (*by, "time_day", "time_hour"))


def report(
    obs: DataFrame, spec: ReportSpec, by: tuple[str, ...] = (), offset_hours: int = 0
) -> DataFrame:
    """Observations straight to the hourly report."""
    return hourly_shares(hourly_totals(obs, spec, by, offset_hours), spec, by)


def daily_shares(totals: DataFrame, spec: ReportSpec) -> DataFrame:
    """Hourly totals rolled up to days; shares are ratios of the daily sums."""
    sums = [F.sum(f.total).alias(f.total) for f in spec.fields]
    daily = totals.groupBy("time_day").agg(F.sum("peopleNum").alias("peopleNum"), *sums)
    return shares_of(daily, spec, ("time_day",))


def register_totals(totals: DataFrame, spec: ReportSpec) -> str:
    """Expose totals to SQL under the spec's view name; returns the name."""
    totals.createOrReplaceTempView(spec.view)
    return spec.view


SLOT = dec.SLOT


def task_hourly_sums(
    records: DataFrame,
    specs: tuple[ReportSpec, ...],
    by: tuple[str, ...] = (),
    on_error: str = "drop",
) -> DataFrame:
    """Hourly sums of several reports from one scan and one shuffle.

    Each record is decoded under the spec of its own task; its counts fill numbered slots
    in the spec's field order. Rows are grouped by (``by``, task, hour). Columns: ``by``,
    ``task``, ``hour``, ``_slot0`` .. ``_slot<n-1>`` (null past the task's field count),
    ``peopleNum`` and ``usable``, the number of records that decoded. Groups without a
    usable record are kept; callers filter on ``usable``. With ``on_error="fail"`` a
    malformed payload raises instead of being left out.
    """
    rows = dec.decode_by_task(
        records.where(F.col("createTime").isNotNull()),
        specs,
        on_error=on_error,
        keep=(*by, "task", hour_number("createTime").alias(HOUR)),
    )
    slot, people = dec.slot_people(max(len(s.fields) for s in specs))
    return rows.groupBy(*by, "task", HOUR).agg(
        *[F.sum(s).alias(f"{SLOT}{i}") for i, s in enumerate(slot)],
        F.sum(people).alias("peopleNum"),
        F.count(F.col(SLOT)).alias("usable"),
    )


def slot_totals(spec: ReportSpec) -> dict[str, Column]:
    """The totals columns of ``spec`` read from ``task_hourly_sums`` slots."""
    return {f.total: F.col(f"{SLOT}{i}") for i, f in enumerate(spec.fields)}


def slot_report_columns(spec: ReportSpec) -> list[Column]:
    """The report columns of ``spec`` (after the keys) from ``task_hourly_sums`` slots."""
    totals = slot_totals(spec)
    counts = [totals[f.total].alias(f.total) for f in spec.fields] if spec.report_counts else []
    shares = [zero_safe_share(totals[f.total], "peopleNum").alias(f.share) for f in spec.fields]
    return [F.col("peopleNum"), *counts, *shares]


def side_by_side(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The gender and the age report side by side, one row per ``by`` and hour present in either.

    Both reports come from one scan: records are summed per (task, hour), each summed row
    carries its own report's columns, and a second aggregate over those few rows per
    hour places the two reports side by side. No join is needed.
    """
    specs = (GENDER, AGE)
    sums = task_hourly_sums(records, specs, by).where(F.col("usable") > 0)
    cols = {}
    for spec in specs:
        is_task = F.col("task") == F.lit(spec.task)
        report = dict(zip(spec.report_columns[2:], slot_report_columns(spec)))
        cols[f"{spec.task}_people"] = F.when(is_task, F.col("peopleNum"))
        for f in spec.fields:
            cols[f.share] = F.when(is_task, report[f.share])
    joined = sums.groupBy(*by, HOUR).agg(*[F.max(cols[c]).alias(c) for c in SIDE_BY_SIDE])
    return with_report_keys(joined).select(*by, "time_day", "time_hour", *SIDE_BY_SIDE)
