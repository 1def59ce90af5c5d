"""Streaming jobs over the recognition records and the broker log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ridership.functions.payload import decoded_fields
from ridership.operators.decode import malformed
from ridership.functions.shares import zero_safe_share
from ridership.functions.timekeys import MICROS_PER_HOUR, hour_number
from ridership.operators import messages as msg
from ridership.operators import reports as rep
from ridership.operators import sinks
from ridership.sources import read_messages, read_records
from ridership.specs import AGE, GENDER, ReportSpec, spec_for
from ridership.streaming.engine import committed_batches, drain, read_drained, table_schema
from ridership.workspace import run_dir


def _report_schema(spec: ReportSpec) -> StructType:
    fields = [StructField("time_day", StringType()), StructField("time_hour", StringType())]
    fields.append(StructField("peopleNum", LongType()))
    if spec.report_counts:
        fields += [StructField(f.total, LongType()) for f in spec.fields]
    fields += [StructField(f.share, DoubleType()) for f in spec.fields]
    return StructType(fields)


def windowed_sums(
    records: DataFrame, spec: ReportSpec, window: str, slide: str | None, watermark: str
) -> DataFrame:
    """Per event-time window, sums of the usable rows of ``spec`` and their number.

    Every row with the exact task and a time feeds the watermark, malformed ones included;
    malformed rows add nothing to the sums. Filtering them out before the aggregate would
    let the optimizer move that filter below the watermark, which would change it.
    """
    rows = records.where((F.col("task") == F.lit(spec.task)) & F.col("createTime").isNotNull())
    timed = rows.withWatermark("createTime", watermark)
    decoded = timed.select("createTime", *[c.alias(n) for n, c in decoded_fields("result", spec).items()])
    valid = F.col("valid")
    people = None
    for name in spec.field_names:
        people = F.col(name) if people is None else people + F.col(name)
    win = F.window("createTime", window, slide) if slide else F.window("createTime", window)
    sums = [F.sum(F.when(valid, F.col(f.name))).alias(f.total) for f in spec.fields]
    return decoded.groupBy(win.alias("window")).agg(
        F.sum(F.when(valid, people)).alias("peopleNum"),
        *sums,
        F.count_if(valid).alias("usable"),
    )


def hourly_report_stream(
    spark: SparkSession,
    records: DataFrame,
    spec: ReportSpec,
    root: str,
    watermark: str = "8 hours",
    trigger: str = "available_now",
    publisher_factory=None,
) -> DataFrame | StreamingQuery:
    """Emit each closed hour's report once; write its message to ``<root>/outbox``.

    With the default trigger all available input is processed and the reports are returned.
    An interval such as ``"10 minutes"`` keeps the stream running and returns its query, to
    be awaited, watched or stopped; the reports land in ``<root>/table``.

    Outbox messages are filed under their report hour, as the hourly job files them.
    With ``publisher_factory`` each micro-batch's messages also go to a broker client,
    after the outbox write; a replayed micro-batch publishes again (at least once).
    """
    sums = windowed_sums(records, spec, "1 hour", None, watermark)

    def to_report(batch: DataFrame, _: int) -> DataFrame:
        closed = batch.where(F.col("usable") > 0).withColumn(
            "hour", hour_number(F.col("window.start"))
        )
        # A micro-batch closes a few hours, one row each: only these move into one file,
        # while the state keeps its own tasks.
        return rep.hourly_shares(rep.with_report_keys(closed), spec).repartition(1)

    def to_outbox(report: DataFrame, _: int) -> None:
        # Filed under the report hour, as the hourly job files it: append mode emits every
        # hour in exactly one micro-batch, and a replayed micro-batch rewrites the same
        # hour folders, so each hour is in the outbox once.
        messages = msg.to_messages(report, spec, with_batch=True)
        sinks.write_outbox(messages, f"{root}/outbox")
        if publisher_factory is not None:
            sinks.publish(messages, publisher_factory)

    running = drain(sums, root, to_report, on_batch=to_outbox, trigger=trigger)
    return running or read_drained(spark, root, _report_schema(spec))


def rebuild_outbox(spark: SparkSession, root: str, spec: ReportSpec, outbox: str | None = None) -> None:
    """Write a report stream's outbox again from the micro-batches that its checkpoint records.

    Rows of a batch that never finished are left out: the stream repeats it when it goes
    on. Neither the checkpoint nor the reports change, and a second run writes the same.
    """
    done = committed_batches(spark, root)
    if not done:
        return
    schema = f"{table_schema(_report_schema(spec))}, batch_id bigint"
    reports = spark.read.schema(schema).parquet(f"{root}/table").where(F.col("batch_id") <= done[-1])
    sinks.write_outbox(msg.to_messages(reports, spec, with_batch=True), outbox or f"{root}/outbox")


def stream_hourly_shares(
    spark: SparkSession,
    data_dir: str,
    report: str = "gender",
    root: str | None = None,
    watermark: str = "8 hours",
    publisher_factory=None,
    trigger: str = "available_now",
) -> DataFrame | StreamingQuery:
    """Either hourly report as a stream (``report`` is ``gender`` or ``age``).

    Each closed UTC hour is emitted once, with its message filed in the outbox; the
    gender and age report streams are this job with their spec.
    """
    spec = spec_for(report)
    root = root or run_dir(spark, f"{spec.task}_hourly_stream")
    records = read_records(spark, data_dir, streaming=True)
    return hourly_report_stream(
        spark, records, spec, root, watermark, trigger, publisher_factory
    )


def gender_hourly_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    watermark: str = "8 hours",
    publisher_factory=None,
    trigger: str = "available_now",
) -> DataFrame | StreamingQuery:
    """Streaming gender report: each closed UTC hour once, 8-hour watermark."""
    root = root or run_dir(spark, "gender_hourly_stream")
    records = read_records(spark, data_dir, streaming=True)
    return hourly_report_stream(
        spark, records, GENDER, root, watermark, trigger, publisher_factory
    )


def age_hourly_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    watermark: str = "8 hours",
    publisher_factory=None,
    trigger: str = "available_now",
) -> DataFrame | StreamingQuery:
    """Streaming age report: each closed UTC hour once, 8-hour watermark."""
    root = root or run_dir(spark, "age_hourly_stream")
    records = read_records(spark, data_dir, streaming=True)
    return hourly_report_stream(
        spark, records, AGE, root, watermark, trigger, publisher_factory
    )


_TASK_COUNTS = StructType(
    [
        StructField("task", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("records", LongType()),
    ]
)


def stream_task_counts(
    spark: SparkSession, data_dir: str, root: str | None = None, watermark: str = "8 hours"
) -> DataFrame:
    """Records per stored task value in hourly event-time windows, emitted when closed."""
    root = root or run_dir(spark, "stream_task_counts")
    rows = read_records(spark, data_dir, streaming=True).where(F.col("createTime").isNotNull())
    counts = (
        rows.withWatermark("createTime", watermark)
        .groupBy("task", F.window("createTime", "1 hour").alias("window"))
        .agg(F.count(F.lit(1)).alias("records"))
    )

    def flat(batch: DataFrame, _: int) -> DataFrame:
        return batch.select(
            "task",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "records",
        )

    drain(counts, root, flat)
    return read_drained(spark, root, _TASK_COUNTS)


_QUARANTINE = StructType(
    [
        StructField("record_id", LongType()),
        StructField("task", StringType()),
        StructField("createTime", TimestampType()),
        StructField("result", StringType()),
        StructField("reason", StringType()),
    ]
)


def quarantine_rows(records: DataFrame) -> DataFrame:
    """Gender and age rows whose payload cannot be decoded, with the reason."""
    return malformed(records, (GENDER, AGE))


def stream_malformed_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Malformed gender and age payloads routed to a quarantine table as they arrive."""
    root = root or run_dir(spark, "stream_malformed_quarantine")
    bad = quarantine_rows(read_records(spark, data_dir, streaming=True))
    drain(bad, root, lambda batch, _: batch)
    return read_drained(spark, root, _QUARANTINE)


_FIRST_SEEN = StructType(
    [StructField("record_id", LongType()), StructField("first_store", TimestampType())]
)


def stream_dedupe_records(
    spark: SparkSession, data_dir: str, root: str | None = None, horizon_days: int = 7
) -> DataFrame:
    """Pass each record id downstream once, with its earliest storeTime.

    Each micro-batch keeps the earliest copy per id and drops ids that an earlier batch
    had. What each batch had is kept in ``<root>/state``, so the output may be moved or
    compacted. Only ids stored within ``horizon_days`` of the batch's earliest storeTime are
    consulted, which bounds the state read per batch the way a watermark on storeTime
    would; copies of one id never lie further apart.
    """
    root = root or run_dir(spark, "stream_dedupe_records")
    rows = read_records(spark, data_dir, streaming=True).select("record_id", "storeTime")
    horizon = _dt.timedelta(days=horizon_days)

    def first_copies(batch: DataFrame, batch_id: int) -> DataFrame:
        # Written once: the time bound and the new ids follow from the written rows.
        path = f"{root}/state/batch_id={batch_id}"
        batch.groupBy("record_id").agg(F.min("storeTime").alias("first_store")).write.mode("overwrite").parquet(path)
        firsts = spark.read.schema(_FIRST_SEEN).parquet(path)
        low = firsts.agg(F.min("first_store")).first()[0]
        if low is None or batch_id == 0:
            return firsts
        # A literal bound on first_store reaches the Parquet scan, so row groups of
        # batches older than the horizon are skipped by their statistics, unread.
        seen = spark.read.schema(f"{table_schema(_FIRST_SEEN)}, batch_id bigint").parquet(f"{root}/state")
        recent = seen.where((F.col("batch_id") < batch_id) & (F.col("first_store") >= F.lit(low - horizon)))
        return firsts.join(recent.select("record_id"), "record_id", "left_anti")

    drain(rows, root, first_copies)
    return read_drained(spark, root, _FIRST_SEEN)


_LATE = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("records", LongType()),
        StructField("late_records", LongType()),
    ]
)


def stream_late_record_counts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    lag_hours: int = 8,
    watermark: str = "1 hour",
) -> DataFrame:
    """Per hour of arrival (storeTime), records and those too late for their hourly run."""
    root = root or run_dir(spark, "stream_late_record_counts")
    rows = read_records(spark, data_dir, streaming=True).where(F.col("createTime").isNotNull())
    cutoff = (hour_number("createTime") + F.lit(1 + lag_hours)) * F.lit(MICROS_PER_HOUR)
    late = F.unix_micros("storeTime") >= cutoff
    counts = (
        rows.withWatermark("storeTime", watermark)
        .groupBy(F.window("storeTime", "1 hour").alias("window"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"))
    )
    drain(
        counts,
        root,
        lambda b, _: b.select(F.col("window.start").alias("window_start"), "records", "late_records"),
    )
    return read_drained(spark, root, _LATE)


_SLIDING = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("peopleNum", LongType()),
        StructField("maleNum", LongType()),
        StructField("malePercent", DoubleType()),
    ]
)


def stream_sliding_day_share(
    spark: SparkSession, data_dir: str, root: str | None = None, watermark: str = "8 hours"
) -> DataFrame:
    """Trailing-day gender share: 24-hour windows sliding by one hour, emitted when closed.

    Records are summed per hour first; the 24-hour windows then add up hourly rows. Each
    record feeds one window instead of 24, and the second aggregate reads one row per
    hour (chained event-time aggregation, with the watermark carried through).
    """
    root = root or run_dir(spark, "stream_sliding_day_share")
    records = read_records(spark, data_dir, streaming=True)
    hourly = windowed_sums(records, GENDER, "1 hour", None, watermark)
    day = F.window(F.window_time("window"), "24 hours", "1 hour").alias("window")
    sums = hourly.groupBy(day).agg(
        *[F.sum(c).alias(c) for c in ("peopleNum", "maleNum", "femaleNum", "usable")]
    )

    def shares(batch: DataFrame, _: int) -> DataFrame:
        return batch.where(F.col("usable") > 0).select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "peopleNum",
            "maleNum",
            zero_safe_share("maleNum", "peopleNum").alias("malePercent"),
        )

    drain(sums, root, shares)
    return read_drained(spark, root, _SLIDING)


_ALERTS = StructType(
    [
        StructField("cameraId", StringType()),
        StructField("last_seen", TimestampType()),
        StructField("alert_at", TimestampType()),
    ]
)


def stream_camera_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    silence_hours: int = 6,
    watermark: str = "1 hour",
) -> DataFrame:
    """Alert once for every silence of a camera of ``silence_hours`` of event time.

    A camera's sightings form a session until none follows for ``silence_hours``; the
    session's end is the alert, given once the watermark passes it. Each alert is
    (cameraId, last_seen, alert_at = last_seen + silence). A sighting can't be later than
    its storage, so cameras whose clocks run ahead count by ``storeTime`` and don't move
    the watermark past the others.
    """
    root = root or run_dir(spark, "stream_camera_silence_alerts")
    rows = (
        read_records(spark, data_dir, streaming=True)
        .where(F.col("cameraId").isNotNull() & F.col("createTime").isNotNull())
        .select("cameraId", F.least("createTime", "storeTime").alias("seen"))
        .withWatermark("seen", watermark)
    )
    session = F.session_window("seen", f"{silence_hours} hours").alias("session")
    silences = rows.groupBy("cameraId", session).agg(F.max("seen").alias("last_seen"))
    drain(silences, root, lambda b, _: b.select("cameraId", "last_seen", F.col("session.end").alias("alert_at")))
    return read_drained(spark, root, _ALERTS)


_SUBSCRIPTION = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("published_at", TimestampType()),
        StructField("body", StringType()),
    ]
)


def stream_message_subscription(
    spark: SparkSession,
    data_dir: str,
    exchange: str = "ops_events",
    binding_key: str = "error",
    root: str | None = None,
) -> DataFrame:
    """Messages of one exchange and binding key, delivered as they appear in the log."""
    root = root or run_dir(spark, "stream_message_subscription")
    got = msg.subscribe(read_messages(spark, data_dir, streaming=True), exchange, binding_key)
    drain(got.select("msg_id", "published_at", "body"), root, lambda b, _: b)
    return read_drained(spark, root, _SUBSCRIPTION)


__all__ = [
    "age_hourly_stream",
    "gender_hourly_stream",
    "stream_camera_silence_alerts",
    "stream_dedupe_records",
    "stream_late_record_counts",
    "stream_malformed_quarantine",
    "stream_message_subscription",
    "stream_sliding_day_share",
    "stream_hourly_shares",
    "stream_task_counts",
]
