"""Analyses of the hourly reports: gaps, profiles, peaks, outliers and side-by-side views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridership.functions import zero_safe_share
from ridership.functions.timekeys import MICROS_PER_HOUR, floor_div, hour_number, utc_timestamp
from ridership.operators import decode as dec
from ridership.operators import reports as rep
from ridership.operators.windows import iso_weekday, trailing_sums
from ridership.sources import read_records
from ridership.specs import AGE, GENDER
from ridership.workspace import shared_dir


def _gender_sums(spark, data_dir) -> DataFrame:
    rows = dec.usable(read_records(spark, data_dir), GENDER, on_error="drop")
    return rep.hourly_sums(rows, GENDER)


def _age_sums(spark, data_dir) -> DataFrame:
    rows = dec.usable(read_records(spark, data_dir), AGE, on_error="drop")
    return rep.hourly_sums(rows, AGE)


def _hour_of(ts: str) -> int:
    return int(utc_timestamp(ts).timestamp()) // 3600


def missing_report_hours(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-03 00:00:00",
    end: str = "2025-04-03 00:00:00",
) -> DataFrame:
    """Whole UTC hours of [start, end) without a gender report row."""
    span = spark.range(_hour_of(start), _hour_of(end)).select(F.col("id").alias("hour"))
    present = _gender_sums(spark, data_dir).select("hour")
    missing = span.join(present, "hour", "left_anti")
    return rep.with_report_keys(missing).select("time_day", "time_hour")


def hour_of_day_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender mix per hour of the day over all days."""
    sums = _gender_sums(spark, data_dir)
    profile = sums.groupBy(F.pmod("hour", F.lit(24)).alias("hour")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("peopleNum").alias("peopleNum"),
        F.sum("maleNum").alias("maleNum"),
    )
    return rep.with_report_keys(profile).select(
        "time_hour",
        "days",
        "peopleNum",
        "maleNum",
        zero_safe_share("maleNum", "peopleNum").alias("malePercent"),
    )


def weekday_hour_passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly passenger count per ISO weekday and hour of the day."""
    sums = _gender_sums(spark, data_dir)
    keyed = sums.select(
        iso_weekday(floor_div(F.col("hour"), 24)).alias("weekday"),
        F.pmod("hour", F.lit(24)).alias("hour"),
        "peopleNum",
    )
    profile = keyed.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("peopleNum").alias("avg_people")
    )
    return rep.with_report_keys(profile).select("weekday", "time_hour", "hours", "avg_people")


def peak_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest report hour of each day; ties go to the earliest hour."""
    sums = _gender_sums(spark, data_dir)
    best = sums.groupBy(floor_div(F.col("hour"), 24).alias("day")).agg(
        F.max(F.struct(F.col("peopleNum"), (-F.col("hour")).alias("neg_hour"))).alias("best")
    )
    peak = best.select(
        (-F.col("best.neg_hour")).alias("hour"), F.col("best.peopleNum").alias("peopleNum")
    )
    return rep.with_report_keys(peak).select("time_day", "time_hour", "peopleNum")


def dominant_age_band_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age report hour, the band with the largest sum (ties to the younger band)."""
    sums = _age_sums(spark, data_dir)
    totals = [F.col(f.total) for f in AGE.fields]
    top = F.greatest(*totals)
    band = F.lit(None).cast("string")
    for f in reversed(AGE.fields):
        band = F.when(F.col(f.total) == top, F.lit(f.name)).otherwise(band)
    all_zero = F.lit(True)
    for c in totals:
        all_zero = all_zero & (c == 0)
    out = sums.select(
        "hour",
        F.when(all_zero, F.lit(None).cast("string")).otherwise(band).alias("band"),
        F.when(all_zero, F.lit(0).cast("long")).otherwise(top).alias("band_count"),
    )
    return rep.with_report_keys(out).select("time_day", "time_hour", "band", "band_count")


def rolling_day_gender_share(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Trailing 24-hour passenger and male counts and male share at every report hour."""
    sums = _gender_sums(spark, data_dir)
    rolled = trailing_sums(sums, hours, ["peopleNum", "maleNum"])
    return rep.with_report_keys(rolled).select(
        "time_day",
        "time_hour",
        F.col("peopleNum").alias("people_24h"),
        F.col("maleNum").alias("male_24h"),
        zero_safe_share("maleNum", "peopleNum").alias("malePercent_24h"),
    )


def hourly_share_outliers(
    spark: SparkSession, data_dir: str, min_people: int = 20, sigmas: float = 3.0
) -> DataFrame:
    """Report hours whose male share lies more than ``sigmas`` deviations from its hour's mean."""
    report = rep.hourly_shares(rep.with_report_keys(_gender_sums(spark, data_dir)), GENDER)
    busy = report.where(F.col("peopleNum") >= min_people)
    # A window per hour of the day holds one row per day, so the statistics need neither a
    # second pass over the records nor a join.
    by_hour = Window.partitionBy("time_hour")
    stats = busy.select(
        "*",
        F.avg("malePercent").over(by_hour).alias("mean"),
        F.stddev_pop("malePercent").over(by_hour).alias("sd"),
    )
    flagged = stats.where(
        (F.col("sd") > 0) & (F.abs(F.col("malePercent") - F.col("mean")) > F.lit(sigmas) * F.col("sd"))
    )
    return flagged.select("time_day", "time_hour", "malePercent", "mean", "sd")


def demographics_hourly_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and age reports side by side, one row per hour present in either."""
    return rep.side_by_side(read_records(spark, data_dir))


def late_record_audit(spark: SparkSession, data_dir: str, lag_hours: int = 8) -> DataFrame:
    """Per task and hour, records stored at or after that hour's run cutoff (hour end + lag)."""
    rows = read_records(spark, data_dir).where(
        F.col("task").isin(GENDER.task, AGE.task) & F.col("createTime").isNotNull()
    )
    hour = hour_number("createTime")
    cutoff = (hour + F.lit(1 + lag_hours)) * F.lit(MICROS_PER_HOUR)
    late = F.unix_micros("storeTime") >= cutoff
    counts = rows.groupBy("task", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records")
    )
    return rep.with_report_keys(counts).select(
        "task", "time_day", "time_hour", "records", "late_records"
    )


def _on_time(lag_hours: int):
    cutoff = (hour_number("createTime") + F.lit(1 + lag_hours)) * F.lit(MICROS_PER_HOUR)
    return F.unix_micros("storeTime") < cutoff


def _replay_sums(spark, data_dir, lag_hours: int) -> DataFrame:
    obs = dec.usable(read_records(spark, data_dir), GENDER, on_error="drop", keep=("storeTime",))
    return rep.hourly_sums(obs.where(_on_time(lag_hours)), GENDER)


def replay_published_gender_report(
    spark: SparkSession, data_dir: str, lag_hours: int = 8
) -> DataFrame:
    """The gender report as hourly runs published it: only records stored before each cutoff.

    A record counts when it was stored before its hour's run, at hour end plus the lag.
    """
    sums = _replay_sums(spark, data_dir, lag_hours)
    return rep.hourly_shares(rep.with_report_keys(sums), GENDER)


def late_impact_by_hour(spark: SparkSession, data_dir: str, lag_hours: int = 8) -> DataFrame:
    """Per gender hour, the full count against what the hourly run saw.

    One aggregate computes both: the sums over every usable record and the sums over the
    records stored before the hour's run cutoff.
    """
    obs = dec.usable(read_records(spark, data_dir), GENDER, on_error="drop", keep=("storeTime",))
    seen = F.col("valid") & _on_time(lag_hours)
    sums = obs.groupBy(hour_number("createTime").alias("hour")).agg(
        F.sum("peopleNum").alias("people_full"),
        F.sum("maleNum").alias("male_full"),
        F.count_if("valid").alias("usable"),
        F.sum(F.when(seen, F.col("peopleNum"))).alias("people_seen"),
        F.sum(F.when(seen, F.col("maleNum"))).alias("male_seen"),
        F.count_if(seen).alias("usable_seen"),
    )
    full = rep.with_report_keys(sums.where(F.col("usable") > 0))
    published = F.when(F.col("usable_seen") > 0, F.col("people_seen")).otherwise(F.lit(0).cast("long"))
    return full.select(
        "time_day",
        "time_hour",
        "people_full",
        published.alias("people_published"),
        (F.col("people_full") - published).alias("missed"),
        zero_safe_share("male_full", "people_full").alias("malePercent_full"),
        F.when(F.col("usable_seen") > 0, zero_safe_share("male_seen", "people_seen")).alias(
            "malePercent_published"
        ),
    )


def passenger_count_forecast(
    spark: SparkSession,
    data_dir: str,
    alpha: float = 0.25,
    until: str | None = None,
    max_days: int = 60,
) -> DataFrame:
    """Forecast the next day's hourly passenger counts from the hourly gender totals.

    The forecast for an hour of the day is an exponentially weighted mean of that hour's
    count over the last ``max_days`` days (weight ``(1 - alpha) ** age``). Days without any
    report are skipped, and other hours without a report row count as zero. ``low`` and
    ``high`` bound it by two weighted standard deviations. The last day of history is
    ``until`` (UTC date) or the last day
    that sightings fill to its end. Sightings stored before they were seen come from
    cameras whose clocks run ahead and don't move that day.
    """
    sums = _gender_sums(spark, data_dir).select(
        floor_div(F.col("hour"), 24).alias("day"), F.pmod("hour", F.lit(24)).alias("hod"), "peopleNum"
    )
    if until is None:
        # One row per report hour: written once, so finding the last day does not scan
        # the records a second time.
        shared_dir(spark)
        sums = sums.checkpoint()
    if until is not None:
        last = F.lit(int(utc_timestamp(until).timestamp()) // 86_400)
    else:
        seen = read_records(spark, data_dir).where("createTime <= storeTime")
        last = seen.select(floor_div(F.max(hour_number("createTime")) + 1, 24) - 1).scalar()
    window = sums.where((F.col("day") <= last) & (F.col("day") > last - F.lit(max_days)))
    present = window.select("day").distinct()
    grid = present.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    filled = grid.join(window, ["day", "hod"], "left").select(
        "day", "hod", F.coalesce("peopleNum", F.lit(0).cast("long")).cast("double").alias("y")
    )
    w = F.pow(F.lit(1.0 - alpha), (last - F.col("day")).cast("double"))
    stats = filled.groupBy("hod").agg(
        (F.sum(w * F.col("y")) / F.sum(w)).alias("mean"),
        (F.sum(w * F.col("y") * F.col("y")) / F.sum(w)).alias("sq"),
        F.count(F.lit(1)).alias("days_used"),
    )
    sd = F.sqrt(F.greatest(F.col("sq") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    target = (last + F.lit(1)) * F.lit(24) + F.col("hod")
    out = stats.select(
        target.alias("hour"),
        F.col("mean").alias("forecast_people"),
        F.greatest(F.col("mean") - F.lit(2.0) * sd, F.lit(0.0)).alias("low"),
        (F.col("mean") + F.lit(2.0) * sd).alias("high"),
        "days_used",
    )
    return rep.with_report_keys(out).select(
        "time_day", "time_hour", "forecast_people", "low", "high", "days_used"
    )
