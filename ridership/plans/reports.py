"""The hourly reports and the analyses built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions import report_json as _report_json
from ridership.functions import rounded_share as _rounded_share
from ridership.operators import decode as dec
from ridership.operators import reports as rep
from ridership.sources import read_records
from ridership.specs import AGE, GENDER, ReportSpec


def _obs(spark, data_dir, spec: ReportSpec, keep=()) -> DataFrame:
    """Decoded rows for aggregation; malformed rows stay with null counts."""
    return dec.usable(read_records(spark, data_dir), spec, on_error="drop", keep=keep)


def gender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.hourly_totals(_obs(spark, data_dir, GENDER), GENDER)


def age_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.hourly_totals(_obs(spark, data_dir, AGE), AGE)


def gender_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male, female and total head counts per UTC day and hour."""
    return gender_totals(spark, data_dir)


def age_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and seven age-band head counts per UTC day and hour."""
    return age_totals(spark, data_dir)


def gender_hourly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender report: counts and rounded shares per UTC day and hour."""
    return rep.hourly_shares(gender_totals(spark, data_dir), GENDER)


def age_hourly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age report: total and rounded band shares per UTC day and hour."""
    return rep.hourly_shares(age_totals(spark, data_dir), AGE)


def rounded_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender hour, the rounded shares, null when nobody was counted."""
    totals = gender_totals(spark, data_dir)
    return totals.select(
        "time_day",
        "time_hour",
        _rounded_share("maleNum", "peopleNum").alias("malePercent"),
        _rounded_share("femaleNum", "peopleNum").alias("femalePercent"),
    )


def report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gender report row as the compact JSON body of its hourly message."""
    shares = gender_hourly_shares(spark, data_dir)
    return shares.select("time_day", "time_hour", _report_json(*GENDER.report_columns).alias("body"))


def sql_over_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers both totals as SQL views and queries the gender one."""
    gender_view = rep.register_totals(gender_totals(spark, data_dir), GENDER)
    rep.register_totals(age_totals(spark, data_dir), AGE)
    return spark.sql(f"select * from {gender_view}")


def daily_gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender report rolled up to UTC days."""
    return rep.daily_shares(gender_totals(spark, data_dir), GENDER)


def daily_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age report rolled up to UTC days."""
    return rep.daily_shares(age_totals(spark, data_dir), AGE)


def gender_report_local_zone(
    spark: SparkSession, data_dir: str, offset_hours: int = 8
) -> DataFrame:
    """The gender report keyed by the sites' local day and hour (fixed UTC offset)."""
    totals = rep.hourly_totals(_obs(spark, data_dir, GENDER), GENDER, offset_hours=offset_hours)
    return rep.hourly_shares(totals, GENDER)


def age_report_local_zone(spark: SparkSession, data_dir: str, offset_hours: int = 8) -> DataFrame:
    """The age report keyed by the sites' local day and hour (fixed UTC offset)."""
    totals = rep.hourly_totals(_obs(spark, data_dir, AGE), AGE, offset_hours=offset_hours)
    return rep.hourly_shares(totals, AGE)


def camera_hourly_gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender report per camera, UTC day and hour."""
    obs = _obs(spark, data_dir, GENDER, keep=("cameraId",))
    return rep.report(obs, GENDER, by=("cameraId",))


def camera_hourly_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age report per camera, UTC day and hour; a null camera is its own group."""
    obs = _obs(spark, data_dir, AGE, keep=("cameraId",))
    return rep.report(obs, AGE, by=("cameraId",))


def zero_total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender report hours with usable records that counted nobody."""
    obs = dec.observations(read_records(spark, data_dir), GENDER, on_error="drop")
    hourly = obs.groupBy(rep.hour_number("createTime").alias("hour")).agg(
        F.sum("peopleNum").alias("peopleNum"), F.count(F.lit(1)).alias("records")
    )
    zero = rep.with_report_keys(hourly).where(F.col("peopleNum") == 0)
    return zero.select("time_day", "time_hour", "records")
