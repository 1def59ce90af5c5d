"""The hourly reports as a service: each hour's messages go out when its cutoff passes.

An hour's run reads it some hours after its end, so an hour closes by the time at which
records are stored, never by camera clocks: a clock that runs ahead closes nothing. The
open hours are a small table of sums. Every micro-batch adds its own sums to the table of
the batch before and writes the result under its own number, so a batch that is replayed
after a failure starts from the same state and writes the same messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ridership.functions.timekeys import MICROS_PER_HOUR, hour_number, hour_start
from ridership.operators import decode as dec
from ridership.operators import messages as msg
from ridership.operators import sinks
from ridership.operators.reports import HOUR, SLOT
from ridership.sources import Tables, read_records
from ridership.specs import AGE, GENDER
from ridership.streaming.engine import drain, read_drained
from ridership.workspace import run_dir

SPECS = (GENDER, AGE)
SLOTS = [f"{SLOT}{i}" for i in range(max(len(s.fields) for s in SPECS))]
SUMS = [*SLOTS, "peopleNum", "usable"]

_MESSAGES = StructType(
    [
        StructField("report", StringType()),
        StructField("hour_start", TimestampType()),
        StructField("exchange", StringType()),
        StructField("routing_key", StringType()),
        StructField("body", StringType()),
    ]
)


def cutoff(hour: str, lag_hours: int):
    """When the run that reads an hour starts, in microseconds since the epoch."""
    return (F.col(hour) + F.lit(1 + lag_hours)) * F.lit(MICROS_PER_HOUR)


def batch_sums(records: DataFrame, lag_hours: int) -> DataFrame:
    """Sums per task and hour of the records stored before the hour's cutoff, and the newest ``stored``.

    ``stored`` counts every record of the task with a time, malformed and late ones too.
    """
    timed = records.where("createTime is not null")
    rows = dec.decode_by_task(timed, SPECS, keep=("task", hour_number("createTime").alias(HOUR), F.unix_micros("storeTime").alias("stored")))
    in_time = F.col("stored") < cutoff(HOUR, lag_hours)
    slots, people = dec.slot_people(len(SLOTS))
    return rows.groupBy("task", HOUR).agg(
        *[F.sum(F.when(in_time, s)).alias(name) for name, s in zip(SLOTS, slots, strict=True)],
        F.sum(F.when(in_time, people)).alias("peopleNum"),
        F.count_if(in_time & F.col(dec.SLOT).isNotNull()).alias("usable"),
        F.max("stored").alias("stored"),
    )


def next_state(before: DataFrame | None, sums: DataFrame, lag_hours: int) -> DataFrame:
    """The hours that are open or ``closing`` after a batch, and each task's newest ``stored``.

    A row without an hour keeps the newest ``stored`` of a task that has no open hour. Sums
    of an hour that an earlier batch closed are left out: they arrived out of order, after
    the hour's message.
    """
    rows = sums.withColumn("closed", F.lit(None).cast("long"))
    if before is not None:
        rows = rows.unionByName(before.where("not closing").drop("closing").withColumn("closed", F.col("stored")))
    marks = rows.groupBy("task").agg(F.max("stored").alias("stored"), F.max("closed").alias("closed"))
    marks = marks.select("task", F.lit(None).cast("long").alias(HOUR), *[F.lit(None).cast("long").alias(c) for c in SUMS], "stored", "closed")
    merged = rows.where(f"{HOUR} is not null").unionByName(marks).groupBy("task", HOUR).agg(
        *[F.sum(c).alias(c) for c in SUMS], F.max("stored").alias("stored"), F.max("closed").alias("closed")
    )
    task = Window.partitionBy("task")
    timed = merged.withColumn("stored", F.max("stored").over(task)).withColumn("closed", F.max("closed").over(task))
    end = cutoff(HOUR, lag_hours)
    is_open = F.col(HOUR).isNull() | F.col("closed").isNull() | (F.col("closed") < end)
    closing = F.coalesce(F.col("stored") >= end, F.lit(False))
    return timed.where(is_open).select("task", HOUR, *SUMS, "stored", closing.alias("closing"))


def serve_hourly_reports(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    lag_hours: int = 8,
    trigger: str = "available_now",
    publisher_factory=None,
) -> DataFrame | StreamingQuery:
    """Publish each hour's gender and age message once, when a record arrives after its cutoff.

    ``records`` is a stream in the order of storage. Messages land in ``<root>/outbox``
    under their report hour and go to the publisher, if there is one; progress and open
    hours are kept in ``<root>/checkpoint`` and ``<root>/state``. An interval such as
    ``"1 minute"`` keeps the service running and returns its query; by default all
    available input is processed and the messages so far are returned.
    """

    def close_hours(batch: DataFrame, batch_id: int) -> DataFrame:
        session = batch.sparkSession
        sums = batch_sums(batch, lag_hours)
        before = session.read.parquet(f"{root}/state/batch_id={batch_id - 1}") if batch_id else None
        state = next_state(before, sums, lag_hours).coalesce(1)
        path = f"{root}/state/batch_id={batch_id}"
        state.write.mode("overwrite").parquet(path)
        closing = session.read.schema(state.schema).parquet(path).where("closing")
        messages = msg.messages_from_task_sums(closing, SPECS, keep=("task", HOUR))
        return messages.select(F.col("task").alias("report"), hour_start(HOUR).alias("hour_start"), "exchange", "routing_key", "body", "batch_id").withColumnRenamed("batch_id", "filed")

    def send(messages: DataFrame, _: int) -> None:
        filed = messages.withColumnRenamed("filed", "batch_id")
        sinks.write_outbox(filed, f"{root}/outbox")
        if publisher_factory is not None:
            sinks.publish(filed, publisher_factory)

    running = drain(records, root, close_hours, on_batch=send, trigger=trigger)
    return running or read_drained(spark, root, _MESSAGES)


def hourly_reports_service(
    spark: SparkSession,
    data_dir: Tables,
    root: str | None = None,
    lag_hours: int = 8,
    trigger: str = "available_now",
    publisher_factory=None,
) -> DataFrame | StreamingQuery:
    """The hourly reports of the stored records as a service; see ``serve_hourly_reports``."""
    root = root or run_dir(spark, "hourly_reports_service")
    records = read_records(spark, data_dir, streaming=True)
    return serve_hourly_reports(spark, records, root, lag_hours, trigger, publisher_factory)
