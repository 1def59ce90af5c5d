"""Run-log jobs: pending report hours and run outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions.timekeys import MICROS_PER_HOUR, floor_div, hour_number, utc_timestamp
from ridership.sources import read_job_runs
from ridership.specs import AGE, GENDER

REPORTS = (GENDER.task, AGE.task)


def _hour(ts: str) -> int:
    return int(utc_timestamp(ts).timestamp()) // 3600


def candidate_hours(spark: SparkSession, start_hour: int, end_hour: int) -> DataFrame:
    """(report, hour) for both reports and every hour number in [start_hour, end_hour)."""
    hours = spark.range(start_hour, end_hour).select(F.col("id").alias("hour"))
    return hours.select(F.explode(F.array(*[F.lit(r) for r in REPORTS])).alias("report"), "hour")


def run_outcomes(runs: DataFrame) -> DataFrame:
    """Per (report, hour): attempts, how many succeeded, and the latest status."""
    micros = F.unix_micros("hour_start")
    keyed = runs.where(F.pmod(micros, F.lit(MICROS_PER_HOUR)) == 0).withColumn(
        "hour", floor_div(micros, MICROS_PER_HOUR)
    )
    return keyed.groupBy("report", "hour").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "ok").alias("ok_runs"),
        F.max(F.struct("started_at", "run_id", "status")).alias("last"),
    )


def pending_hours(spark: SparkSession, runs: DataFrame, start_hour: int, end_hour: int) -> DataFrame:
    """Candidate (report, hour) without a successful run, with attempts and last status."""
    outcomes = run_outcomes(runs)
    joined = candidate_hours(spark, start_hour, end_hour).join(
        outcomes, ["report", "hour"], "left"
    )
    pending = joined.where(F.coalesce(F.col("ok_runs"), F.lit(0)) == 0)
    return pending.select(
        "report",
        "hour",
        F.coalesce(F.col("attempts"), F.lit(0).cast("long")).alias("attempts"),
        F.col("last.status").alias("last_status"),
    )


def pending_report_hours(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-03 00:00:00",
    end: str = "2025-03-31 00:00:00",
) -> DataFrame:
    """Report hours of [start, end) that never finished successfully, with their attempts."""
    pending = pending_hours(spark, read_job_runs(spark, data_dir), _hour(start), _hour(end))
    return pending.select(
        "report",
        F.timestamp_micros(F.col("hour") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
        "attempts",
        "last_status",
    )


def run_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run attempts by outcome and mean duration, per report and day of the reported hour."""
    runs = read_job_runs(spark, data_dir)
    day = F.date_from_unix_date(floor_div(hour_number("hour_start"), 24)).alias("day")
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return runs.groupBy("report", day).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "ok").alias("ok_runs"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.count_if(F.col("status") == "running").alias("running_runs"),
        F.avg(seconds).alias("avg_seconds"),
    )
