"""Jobs that mend what went out: corrected messages, and messages that the broker never got."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions.timekeys import MICROS_PER_HOUR, hour_number, hour_start, previous_hour_range, utc_timestamp
from ridership.operators import filters, sinks
from ridership.operators import messages as msg
from ridership.operators import reports as rep
from ridership.plans.jobs import messages_of_hours
from ridership.sources import Tables, read_messages, read_records
from ridership.specs import AGE, GENDER
from ridership.workspace import run_dir, write_table

SPECS = (GENDER, AGE)


def _send(spark: SparkSession, messages: DataFrame, outbox: str | None, publisher_factory) -> DataFrame:
    """File messages under their report hour, hand them to the publisher, and return them."""
    sent = write_table(messages, "sent_messages")
    sinks.write_outbox(sent, outbox or run_dir(spark, "outbox"))
    if publisher_factory is not None:
        sinks.publish(sent, publisher_factory)
    return sent.select(F.col("task").alias("report"), hour_start("hour").alias("hour_start"), "exchange", "routing_key", "body")


def changed_messages(records: DataFrame, lag_hours: int = 8, on_error: str = "fail") -> DataFrame:
    """Messages that differ from those of the hourly runs, as records came in after these.

    A run saw what was stored within ``lag_hours`` of its hour's end. One scan sums what it
    saw and what came later side by side, so both messages follow from a few rows an hour.
    """
    end = (hour_number("createTime") + F.lit(1 + lag_hours)) * F.lit(MICROS_PER_HOUR)
    marked = records.withColumn("late", F.unix_micros("storeTime") >= end)
    sums = write_table(rep.task_hourly_sums(marked, SPECS, ("late",), on_error), "sums_by_run")
    values = [c for c in sums.columns if c not in ("late", "task", rep.HOUR)]
    after = msg.messages_from_task_sums(sums.groupBy("task", rep.HOUR).agg(*[F.sum(c).alias(c) for c in values]), SPECS, ("task", rep.HOUR))
    before = msg.messages_from_task_sums(sums.where("not late"), SPECS, ("task", rep.HOUR))
    sent = before.select("task", rep.HOUR, F.col("body").alias("sent"))
    return after.join(sent, ["task", rep.HOUR], "left").where("sent is null or sent <> body").drop("sent")


def late_correction_messages(
    spark: SparkSession,
    data_dir: Tables,
    start: str = "2025-03-03 00:00:00",
    as_of: str = "2025-03-31 00:00:00",
    lag_hours: int = 8,
    on_error: str = "drop",
    outbox: str | None = None,
    publisher_factory=None,
) -> DataFrame:
    """Publish a new message for every hour since ``start`` whose report changed after its run.

    The new message replaces the hour's batch in the outbox; the batches of other hours keep
    their files. Records stored from ``as_of`` on are left to the next correction.
    """
    _, end = previous_hour_range(as_of, lag_hours)
    records = filters.time_range(read_records(spark, data_dir), start, end)
    known = records.where(F.col("storeTime") < F.lit(utc_timestamp(as_of)))
    return _send(spark, changed_messages(known, lag_hours, on_error), outbox, publisher_factory)


def broker_catchup_publish(
    spark: SparkSession,
    data_dir: Tables,
    start: str = "2025-03-03 00:00:00",
    as_of: str = "2025-04-03 08:00:00",
    lag_hours: int = 8,
    on_error: str = "drop",
    outbox: str | None = None,
    publisher_factory=None,
) -> DataFrame:
    """Publish the message of every due hour since ``start`` that the broker log doesn't hold.

    Only the records of those hours are read. Delivery is at least once: a run that stops
    after publishing finds the same hours missing until the log shows them.
    """
    _, end = previous_hour_range(as_of, lag_hours)
    first, last = (int(utc_timestamp(t).timestamp()) // 3600 for t in (start, end))
    due = spark.range(first, last).select(F.explode(F.array(*[F.lit(s.task) for s in SPECS])).alias("report"), F.col("id").alias("hour"))
    missing = rep.with_report_keys(due).join(msg.report_messages(read_messages(spark, data_dir), SPECS), ["report", "time_day", "time_hour"], "left_anti")
    missing = write_table(missing.select("report", "hour"), "missing_hours")
    return _send(spark, messages_of_hours(read_records(spark, data_dir), missing, start, end, on_error), outbox, publisher_factory)
