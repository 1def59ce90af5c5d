"""Message jobs: routing, the outbox, subscriptions, fan-out and the broker log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions.timekeys import floor_div, hour_number
from ridership.operators import messages as msg
from ridership.operators import sinks
from ridership.operators import reports as rep
from ridership.sources import read_bindings, read_messages, read_records
from ridership.specs import AGE, GENDER
from ridership.workspace import run_dir


def routed_reports(records: DataFrame) -> DataFrame:
    """Both reports over ``records`` as messages with their batch id (report hour or day).

    One scan and one shuffle: records are decoded under their own task's spec and summed
    per (task, hour); each summed row becomes its report's message.
    """
    sums = rep.task_hourly_sums(records, (GENDER, AGE))
    return msg.messages_from_task_sums(sums, (GENDER, AGE))


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gender and age report row addressed to its exchange and routing key."""
    return routed_reports(read_records(spark, data_dir)).select("exchange", "routing_key", "body")


def publish_messages(
    spark: SparkSession, data_dir: str, outbox: str | None = None, publisher_factory=None
) -> DataFrame:
    """Publish all routed report messages to the outbox, twice; the rerun adds no copy.

    Messages are filed by report hour, as the hourly jobs file them. Returns the outbox
    read back. With ``publisher_factory`` the messages also go to a broker client, once
    per partition.
    """
    path = outbox or run_dir(spark, "outbox")
    # The routed messages are staged once, so the writes and the hand-off to a broker read
    # one small table instead of recomputing the reports from the records each time.
    staged_path = run_dir(spark, "routed")
    routed = routed_reports(read_records(spark, data_dir))
    routed.write.parquet(staged_path)
    staged = spark.read.schema(routed.schema).parquet(staged_path)
    for _ in range(2):
        sinks.write_outbox(staged, path)
    if publisher_factory is not None:
        sinks.publish(staged, publisher_factory)
    return sinks.read_outbox(spark, path).select("exchange", "routing_key", "body")


def subscribe_messages(
    spark: SparkSession, data_dir: str, exchange: str = "ops_events", binding_key: str = "error"
) -> DataFrame:
    """Messages a queue bound to ``exchange`` with ``binding_key`` receives."""
    got = msg.subscribe(read_messages(spark, data_dir), exchange, binding_key)
    return got.select("msg_id", "published_at", "body")


def deliver_to_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message fanned out to each queue whose binding matches it."""
    delivered = msg.deliver(read_messages(spark, data_dir), read_bindings(spark, data_dir))
    return delivered.select("queue", "msg_id", "routing_key", "body")


def unbound_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that no queue binding receives."""
    lost = msg.unbound(read_messages(spark, data_dir), read_bindings(spark, data_dir))
    return lost.select("msg_id", "exchange", "routing_key", "published_at")


def parse_report_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender report messages of the broker log as typed report rows."""
    return msg.parse_gender_reports(read_messages(spark, data_dir), GENDER)


def report_message_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest gender report message per report hour."""
    parsed = msg.parse_gender_reports(read_messages(spark, data_dir), GENDER)
    return msg.latest_per_hour(parsed)


def message_volume_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and null bodies per exchange, routing key and UTC day of publishing."""
    rows = read_messages(spark, data_dir)
    day = F.date_from_unix_date(floor_div(hour_number("published_at"), 24)).alias("day")
    return rows.groupBy("exchange", "routing_key", day).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("body").isNull()).alias("null_bodies"),
    )
