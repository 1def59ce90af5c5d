"""Explicit schemas of every table the jobs read. Schemas are declared, never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORDS = StructType(
    [
        StructField("record_id", LongType()),
        StructField("createTime", TimestampType()),
        StructField("task", StringType()),
        StructField("result", StringType()),
        StructField("cameraId", StringType()),
        StructField("storeTime", TimestampType()),
    ]
)

# Extended-JSON document export: the id and the time are wrapped in one-field objects.
EXPORT = StructType(
    [
        StructField("_id", StructType([StructField("$oid", StringType())])),
        StructField("createTime", StructType([StructField("$date", TimestampType())])),
        StructField("task", StringType()),
        StructField("result", StringType()),
        StructField("cameraId", StringType()),
    ]
)

MESSAGES = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("exchange", StringType()),
        StructField("routing_key", StringType()),
        StructField("body", StringType()),
        StructField("published_at", TimestampType()),
    ]
)

BINDINGS = StructType(
    [
        StructField("binding_id", LongType()),
        StructField("queue", StringType()),
        StructField("exchange", StringType()),
        StructField("binding_key", StringType()),
    ]
)

INSTALLS = StructType(
    [
        StructField("install_id", LongType()),
        StructField("cameraId", StringType()),
        StructField("site", StringType()),
        StructField("elevator", StringType()),
        StructField("installed_at", TimestampType()),
        StructField("removed_at", TimestampType()),
    ]
)

JOB_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("report", StringType()),
        StructField("hour_start", TimestampType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("records_read", LongType()),
    ]
)

GENDER_REPORT_HISTORY = StructType(
    [
        StructField("time_day", StringType()),
        StructField("time_hour", StringType()),
        StructField("peopleNum", LongType()),
        StructField("maleNum", LongType()),
        StructField("femaleNum", LongType()),
        StructField("malePercent", DoubleType()),
        StructField("femalePercent", DoubleType()),
        StructField("updated_at", TimestampType()),
    ]
)

# Parsed gender report message body.
GENDER_REPORT_BODY = StructType(
    [
        StructField("time_day", StringType()),
        StructField("time_hour", StringType()),
        StructField("peopleNum", LongType()),
        StructField("maleNum", LongType()),
        StructField("femaleNum", LongType()),
        StructField("malePercent", DoubleType()),
        StructField("femalePercent", DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "recognize_result": RECORDS,
    "recognize_export": EXPORT,
    "recognize_export_main": EXPORT,
    "camera_installs": INSTALLS,
    "mq_messages": MESSAGES,
    "queue_bindings": BINDINGS,
    "job_runs": JOB_RUNS,
    "gender_report_history": GENDER_REPORT_HISTORY,
}

__all__ = [
    "BINDINGS",
    "BooleanType",
    "EXPORT",
    "GENDER_REPORT_BODY",
    "GENDER_REPORT_HISTORY",
    "INSTALLS",
    "JOB_RUNS",
    "MESSAGES",
    "RECORDS",
    "TABLE_SCHEMAS",
]
