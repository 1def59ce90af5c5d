"""Record-level jobs: scanning, selection, decoding and the per-record column functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions import format_time as _format_time
from ridership.functions import hour_bounds as _hour_bounds
from ridership.functions import hour_number
from ridership.functions import positional_count as _positional_count
from ridership.functions import zero_safe_share as _zero_safe_share
from ridership.functions.timekeys import day_key as _day_key
from ridership.functions.timekeys import hour_key as _hour_key
from ridership.operators import decode as dec
from ridership.operators import filters
from ridership.operators.export import flatten_export
from ridership.operators.reports import with_report_keys
from ridership.sources import read_export, read_records, source_of
from ridership.specs import AGE, GENDER, SPECS
from ridership.workspace import run_dir


def scan_records(spark: SparkSession, data_dir: str, fmt: str = "parquet", extended: bool = False) -> DataFrame:
    """Raw records with the declared schema: record_id, createTime, task, result.

    ``fmt="json"`` reads one document per line from ``<folder>/recognize_result.json``. With
    ``extended`` the documents are extended JSON (``_id.$oid``, ``createTime.$date``), and
    ``record_id`` is the text of their id.
    """
    if extended:
        rows = flatten_export(read_export(spark, source_of(data_dir, "recognize_result", fmt)))
    else:
        rows = read_records(spark, data_dir, fmt=fmt)
    return rows.select("record_id", "createTime", "task", "result")


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the three fields the reports read: createTime, task, result."""
    return filters.project_fields(read_records(spark, data_dir))


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-10 08:00:00",
    end: str = "2025-03-10 09:00:00",
) -> DataFrame:
    """Records of any task with ``start <= createTime < end`` (UTC)."""
    return filters.time_range(read_records(spark, data_dir), start, end)


def filter_task(spark: SparkSession, data_dir: str, task: str = "gender") -> DataFrame:
    """Records whose task equals ``task`` exactly."""
    return filters.for_task(read_records(spark, data_dir), task)


def filter_previous_hour(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-20 19:20:00", lag_hours: int = 8
) -> DataFrame:
    """Records of the last whole hour ending at or before ``as_of - lag_hours``."""
    return filters.previous_hour(read_records(spark, data_dir), as_of, lag_hours)


def limit_records(
    spark: SparkSession, data_dir: str, n: int = 100, task: str = "gender"
) -> DataFrame:
    """The first ``n`` qualifying records of ``task`` (non-null time), earliest first."""
    rows = filters.with_time(filters.for_task(read_records(spark, data_dir), task))
    return filters.limit_records(rows, n).select("record_id", "createTime", "storeTime", "result")


def _decode_task(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    rows = filters.for_task(read_records(spark, data_dir), spec.task)
    decoded = dec.decode(rows, spec)
    return decoded.select("record_id", *spec.field_names, "valid")


def decode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gender record's decoded male and female counts and whether it decodes."""
    return _decode_task(spark, data_dir, GENDER)


def decode_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every age record's seven decoded band counts and whether it decodes."""
    return _decode_task(spark, data_dir, AGE)


def gender_observations(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed gender observations of the whole table."""
    return dec.observations(read_records(spark, data_dir), GENDER, on_error=on_error)


def age_observations(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed age observations of the whole table."""
    return dec.observations(read_records(spark, data_dir), AGE, on_error=on_error)


def people_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count of every decodable gender or age record (any time).

    One pass: each record is decoded under its own task's spec and its counts summed.
    """
    rows = dec.decode_by_task(read_records(spark, data_dir), (GENDER, AGE))
    _, people = dec.slot_people(max(len(GENDER.fields), len(AGE.fields)))
    return dec.where_decoded(rows, F.col(dec.SLOT).isNotNull()).select("record_id", "task", people.alias("peopleNum"))


def positional_count(
    spark: SparkSession, data_dir: str, token: int = 2, width: int = 7
) -> DataFrame:
    """The integer in token ``token`` after ``width`` characters, for every record."""
    records = read_records(spark, data_dir)
    return records.select("record_id", _positional_count("result", token, width).alias("count"))


def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record time as UTC text ``yyyy-MM-dd HH:mm:ss``."""
    rows = filters.with_time(read_records(spark, data_dir))
    return rows.select("record_id", _format_time("createTime").alias("time_text"))


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's report day (UTC date text)."""
    rows = filters.with_time(read_records(spark, data_dir))
    return rows.select("record_id", _day_key(hour_number("createTime")).alias("time_day"))


def hour_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's report hour: a space and the two-digit UTC hour."""
    rows = filters.with_time(read_records(spark, data_dir))
    return rows.select("record_id", _hour_key(hour_number("createTime")).alias("time_hour"))


def hour_bounds(spark: SparkSession, data_dir: str, lag_hours: int = 8) -> DataFrame:
    """For every distinct storeTime taken as a run time, the hour that run reads."""
    runs = read_records(spark, data_dir).select(F.col("storeTime").alias("as_of")).distinct()
    start, end = _hour_bounds("as_of", lag_hours)
    return runs.select("as_of", start.alias("hour_start"), end.alias("hour_end"))


def zero_safe_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable gender record, its male and female shares, 0.0 on a zero count."""
    rows = dec.observations(
        read_records(spark, data_dir), GENDER, on_error="drop", keep=("record_id",)
    )
    return rows.select(
        "record_id",
        _zero_safe_share("maleNum", "peopleNum").alias("malePercent"),
        _zero_safe_share("femaleNum", "peopleNum").alias("femalePercent"),
    )


def _malformed(records: DataFrame) -> DataFrame:
    return dec.malformed(records, (GENDER, AGE))


def malformed_payload_quarantine(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Gender and age records whose payload cannot be decoded, with the reason.

    The quarantine is written as a Parquet table at ``table`` (by default a fresh folder
    under the shared folder), replaced on a rerun, and returned read back. The reports
    themselves skip these records and go on with the good ones.
    """
    path = table or run_dir(spark, "quarantine")
    bad = _malformed(read_records(spark, data_dir))
    bad.write.mode("overwrite").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def payload_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed gender and age payloads counted by task and reason."""
    bad = _malformed(read_records(spark, data_dir))
    return bad.groupBy("task", "reason").agg(F.count(F.lit(1)).alias("records"))


def task_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored task value with its volume, normal form and whether reports use it."""
    counts = read_records(spark, data_dir).groupBy("task").agg(F.count(F.lit(1)).alias("records"))
    return counts.select(
        "task",
        "records",
        F.lower(F.btrim(F.col("task"), F.lit(" "))).alias("normalized"),
        F.coalesce(F.col("task").isin(*SPECS), F.lit(False)).alias("used"),
    )


def hourly_record_counts_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record volume per UTC day, hour and stored task value."""
    rows = filters.with_time(read_records(spark, data_dir))
    counts = rows.groupBy(hour_number("createTime").alias("hour"), "task").agg(
        F.count(F.lit(1)).alias("records")
    )
    return with_report_keys(counts).select("time_day", "time_hour", "task", "records")


def clock_skew_records(spark: SparkSession, data_dir: str, max_days: int = 30) -> DataFrame:
    """Records seen after they were stored, or stored more than ``max_days`` after."""
    return read_records(spark, data_dir).where(filters.wrong_clock(max_days)).select(
        "record_id", "cameraId", "task", "createTime", "storeTime"
    )
