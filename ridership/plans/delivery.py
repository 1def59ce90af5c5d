"""Where reports got lost on their way from the records to the queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions.timekeys import hour_start, previous_hour_range, utc_timestamp
from ridership.operators import filters
from ridership.operators import messages as msg
from ridership.operators import reports as rep
from ridership.plans.runs import candidate_hours, run_outcomes
from ridership.sources import Tables, read_bindings, read_job_runs, read_messages, read_records
from ridership.specs import AGE, GENDER

SPECS = (GENDER, AGE)
#: What a report needs, in order: the stage and the column that counts it.
STAGES = (("records", "records"), ("run", "ok_runs"), ("message", "messages"), ("queue", "queues"))


def bound_queues(bindings: DataFrame) -> DataFrame:
    """``report`` and ``queues``: how many queues receive each report's messages.

    All messages of a report share one exchange and key, so they reach the same queues and
    needn't be fanned out to count these.
    """
    report = None
    for spec in SPECS:
        is_bound = (F.col("exchange") == spec.exchange) & (F.col("binding_key") == spec.routing_key)
        report = F.when(is_bound, spec.task) if report is None else report.when(is_bound, spec.task)
    bound = bindings.select(report.alias("report"), "queue").where("report is not null")
    return bound.groupBy("report").agg(F.count_distinct("queue").alias("queues"))


def report_delivery_audit(
    spark: SparkSession,
    data_dir: Tables,
    start: str = "2025-03-03 00:00:00",
    as_of: str = "2025-04-03 08:00:00",
    lag_hours: int = 8,
) -> DataFrame:
    """Every due hour of both reports with what each stage holds of it, and where it got lost.

    ``lost_at`` names the first stage without anything: ``records``, ``run``, ``message`` or
    ``queue``. Later stages are counted all the same, as a message can go out by other ways
    than a logged run. Each table is reduced to a row per hour before these are joined.
    """
    _, end = previous_hour_range(as_of, lag_hours)
    first, last = (int(utc_timestamp(t).timestamp()) // 3600 for t in (start, end))
    due = rep.with_report_keys(candidate_hours(spark, first, last))
    sums = rep.task_hourly_sums(filters.time_range(read_records(spark, data_dir), start, end), SPECS)
    records = sums.select(F.col("task").alias("report"), "hour", F.col("usable").alias("records"))
    runs = run_outcomes(read_job_runs(spark, data_dir)).select("report", "hour", "ok_runs")
    hours = ["report", "time_day", "time_hour"]
    sent = msg.report_messages(read_messages(spark, data_dir), SPECS).groupBy(*hours).agg(F.count(F.lit(1)).alias("messages"))
    found = due.join(records, ["report", "hour"], "left").join(runs, ["report", "hour"], "left").join(sent, hours, "left")
    found = found.join(bound_queues(read_bindings(spark, data_dir)), "report", "left")
    found = found.withColumn("queues", F.when(F.col("messages") > 0, F.col("queues")))
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for _, c in STAGES]
    lost = F.coalesce(*[F.when(F.col(c) == 0, stage) for stage, c in STAGES])
    return found.select("report", hour_start("hour").alias("hour_start"), *counts).withColumn("lost_at", lost)
