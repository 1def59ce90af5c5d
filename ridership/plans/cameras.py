"""Per-camera jobs: split reports, rankings, silence gaps, sketches and traffic anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridership.functions.payload import parsed_counts
from ridership.functions.timekeys import MICROS_PER_HOUR, floor_div, hour_number, utc_timestamp
from ridership.operators import decode as dec
from ridership.operators import filters
from ridership.operators import reports as rep
from ridership.operators.sketches import heavy_hitters
from ridership.sources import Tables, read_installs, read_records
from ridership.specs import AGE, GENDER
from ridership.workspace import write_table


def top_cameras_by_passengers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` cameras that counted the most passengers in usable gender records."""
    obs = dec.observations(
        read_records(spark, data_dir), GENDER, on_error="drop", keep=("cameraId",)
    ).where(F.col("cameraId").isNotNull())
    per_camera = obs.groupBy("cameraId").agg(F.sum("peopleNum").alias("peopleNum"))
    order = [F.col("peopleNum").desc(), F.col("cameraId").asc()]
    top = per_camera.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "cameraId", "peopleNum")


def camera_silence_gaps(spark: SparkSession, data_dir: str, min_gap_hours: int = 6) -> DataFrame:
    """Periods longer than ``min_gap_hours`` in which a camera stored no sighting.

    Times are bucketed by the gap length: two times in one bucket are closer than the gap,
    so every qualifying gap runs from the last time of a bucket to the first time of the
    camera's next non-empty bucket. Only per-bucket minima and maxima are shuffled, so a
    camera with a third of all rows costs no more than a quiet one.
    """
    width = min_gap_hours * MICROS_PER_HOUR
    rows = read_records(spark, data_dir).where(
        F.col("cameraId").isNotNull() & F.col("createTime").isNotNull()
    )
    micros = F.unix_micros("createTime")
    buckets = rows.groupBy("cameraId", floor_div(micros, width).alias("bucket")).agg(
        F.min(micros).alias("first"), F.max(micros).alias("last")
    )
    nxt = F.lead("first").over(Window.partitionBy("cameraId").orderBy("bucket"))
    pairs = buckets.select("cameraId", F.col("last").alias("start"), nxt.alias("end"))
    gaps = pairs.where(F.col("end") - F.col("start") > F.lit(width))
    return gaps.select(
        "cameraId",
        F.timestamp_micros("start").alias("gap_start"),
        F.timestamp_micros("end").alias("gap_end"),
        ((F.col("end") - F.col("start")) / F.lit(float(MICROS_PER_HOUR))).alias("gap_hours"),
    )


def approx_distinct_cameras_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct active cameras per UTC day (HyperLogLog++)."""
    rows = read_records(spark, data_dir).where(
        F.col("cameraId").isNotNull() & F.col("createTime").isNotNull()
    )
    day = F.date_from_unix_date(floor_div(hour_number("createTime"), 24)).alias("day")
    est = rows.groupBy(day).agg(F.approx_count_distinct("cameraId", rsd).alias("n"))
    return est.select("day", F.col("n").cast("double").alias("cameras_est"))


def approx_top_cameras(spark: SparkSession, data_dir: str, min_share: float = 0.02) -> DataFrame:
    """Cameras holding at least ``min_share`` of all records, found in one bounded-memory pass."""
    rows = read_records(spark, data_dir).select("cameraId")
    return heavy_hitters(rows, "cameraId", min_share)


def approx_people_quantiles_hourly(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Per report hour, approximate median and 90th percentile of people per gender sighting."""
    obs = dec.observations(read_records(spark, data_dir), GENDER, on_error="drop")
    q = obs.groupBy(hour_number("createTime").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("peopleNum", [0.5, 0.9], accuracy).alias("q"),
    )
    return rep.with_report_keys(q).select(
        "time_day",
        "time_hour",
        "records",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    )


def camera_hourly_counts(records: DataFrame) -> DataFrame:
    """Records per camera and hour number, for every camera and time present."""
    rows = records.where(F.col("cameraId").isNotNull() & F.col("createTime").isNotNull())
    return rows.groupBy("cameraId", hour_number("createTime").alias("hour")).agg(
        F.count(F.lit(1)).alias("records")
    )


def camera_hours(records: DataFrame) -> DataFrame:
    """``camera_hourly_counts`` with a zero for every silent hour since a camera's first one.

    Silent hours count up to the newest hour of all cameras, which may still be going on
    and has rows only for cameras already seen in it.
    """
    counts = camera_hourly_counts(records)
    newest = records.where(F.col("cameraId").isNotNull()).agg(F.max(hour_number("createTime"))).first()[0] or 0
    first = counts.groupBy("cameraId").agg(F.min("hour").alias("first")).where(F.col("first") < newest)
    every = first.select("cameraId", F.explode(F.sequence("first", F.lit(newest - 1).cast("long"))).alias("hour"))
    return every.join(counts, ["cameraId", "hour"], "full").select(
        "cameraId", "hour", F.coalesce("records", F.lit(0).cast("long")).alias("records")
    )


def camera_traffic_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 4.0, own_days: int = 7
) -> DataFrame:
    """Camera hours whose record count breaks from the usual traffic, silent hours included.

    The norm of a camera at an hour of the day is the median count of its hours at that
    time and their interquartile range, scaled to a standard deviation and floored at 1. A
    camera known for fewer than ``own_days`` days is held against the norm of all cameras
    at that time. An hour is flagged when its robust z-score exceeds ``threshold`` in
    either direction. Sightings with a wrong clock belong to no known hour and aren't
    counted. Counting comes before any window, so a camera holding a large share of the
    rows is one row per hour there.
    """
    records = read_records(spark, data_dir).where(~filters.wrong_clock())
    counts = camera_hours(records).withColumn("hod", F.pmod("hour", F.lit(24)))
    quartiles = F.percentile_approx("records", [0.25, 0.5, 0.75], 1000)
    usual = counts.groupBy("hod").agg(quartiles.alias("usual"))
    slot = Window.partitionBy("cameraId", "hod")
    normed = counts.select("*", quartiles.over(slot).alias("own"), F.count(F.lit(1)).over(slot).alias("days")).join(
        F.broadcast(usual), "hod"  # 24 rows
    )
    q = F.when(F.col("days") < own_days, F.col("usual")).otherwise(F.col("own"))
    scale = F.greatest((q[2] - q[0]) / F.lit(1.349), F.lit(1.0))
    scored = normed.withColumn("expected", q[1].cast("double")).withColumn("score", (F.col("records") - q[1]) / scale)
    return rep.with_report_keys(scored.where(F.abs("score") > threshold)).select(
        "cameraId",
        "time_day",
        "time_hour",
        "records",
        "expected",
        "score",
        F.when(F.col("score") > 0, "surge").otherwise("drop").alias("kind"),
    )


def _epoch_day(time: Column | str) -> Column:
    return floor_div(hour_number(time), 24)


def camera_days(installs: DataFrame, first: int, last: int) -> DataFrame:
    """``cameraId``, ``day``, ``site`` and ``elevator`` of each day from ``first`` to ``last`` on which a camera hung.

    Days are numbers since the epoch (UTC). Of several installations on a day the one
    installed last counts, then the larger ``install_id``.
    """
    removed = _epoch_day(F.timestamp_micros(F.unix_micros("removed_at") - 1))
    since = F.greatest(_epoch_day("installed_at"), F.lit(first))
    until = F.least(removed, F.lit(last))  # without the null of one that still hangs
    held = installs.withColumns({"_since": since, "_until": until}).where("_since <= _until")
    days = held.withColumn("day", F.explode(F.sequence("_since", "_until")))
    place = F.max_by(F.struct("site", "elevator"), F.struct("installed_at", "install_id")).alias("place")
    return days.groupBy("cameraId", "day").agg(place).select("cameraId", "day", "place.*")


def _latest_sightings(records: DataFrame) -> DataFrame:
    """The latest version of every record, with ``unreadable`` in place of its payload.

    Payloads of the reports travel whole, as they are short. Of others the beginning does: it
    only decides which of two versions stored at the same moment counts.
    """
    reported = F.col("task").isin(GENDER.task, AGE.task)
    payload = F.when(F.coalesce(reported, F.lit(False)), F.col("result")).otherwise(F.substring("result", 1, 200))
    version = F.struct((-F.unix_micros("storeTime")).alias("_stored"), "createTime", "task", payload.alias("result"), "cameraId", "storeTime")
    latest = records.groupBy("record_id").agg(F.min(version).alias("v")).select("v.*").where("cameraId is not null")
    unreadable = None
    for spec in (GENDER, AGE):
        broken = parsed_counts("result", spec).isNull()
        is_task = F.col("task") == spec.task
        unreadable = F.when(is_task, broken) if unreadable is None else unreadable.when(is_task, broken)
    return latest.select("cameraId", "createTime", "storeTime", unreadable.alias("unreadable"))


def camera_health_daily(
    spark: SparkSession, data_dir: Tables, start: str = "2025-03-03 00:00:00", end: str = "2025-04-03 00:00:00", lag_hours: int = 8
) -> DataFrame:
    """Every day of every camera that hung somewhere: what it stored, and what was wrong with it.

    Days are UTC days of storage. ``unreadable`` counts gender and age payloads that don't
    decode, ``wrong_clock`` records without a time or with an impossible one, and ``late``
    other records that missed their hour's run. ``silent_days`` tells for how many of its
    days a camera has stored nothing. Cameras that never stored a record are left out.
    """
    first, after = (int(utc_timestamp(t).timestamp()) // 86_400 for t in (start, end))
    wrong = F.coalesce(filters.wrong_clock(), F.lit(True))
    cutoff = (hour_number("createTime") + F.lit(1 + lag_hours)) * F.lit(MICROS_PER_HOUR)
    counts = _latest_sightings(read_records(spark, data_dir)).groupBy("cameraId", _epoch_day("storeTime").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("unreadable").alias("unreadable"),
        F.count_if(wrong).alias("wrong_clock"),
        F.count_if(~wrong & (F.unix_micros("storeTime") >= cutoff)).alias("late"),
    )
    counts = write_table(counts, "camera_day_counts")
    hung = camera_days(read_installs(spark, data_dir), first, after - 1).join(counts.select("cameraId").distinct(), "cameraId", "left_semi")
    values = ["records", "unreadable", "wrong_clock", "late"]
    days = hung.join(counts, ["cameraId", "day"], "left").fillna(0, values)
    in_order = Window.partitionBy("cameraId").orderBy("day")
    days = days.withColumn("_n", F.row_number().over(in_order))
    active = F.max(F.when(F.col("records") > 0, F.col("_n"))).over(in_order)
    silent = (F.col("_n") - F.coalesce(active, F.lit(0))).cast("long").alias("silent_days")
    return days.select("cameraId", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "site", "elevator", *values, silent)
