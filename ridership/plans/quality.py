"""Input quality: duplicate copies, latest versions and the report over de-duplicated input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.operators import decode as dec
from ridership.operators import reports as rep
from ridership.sources import read_records
from ridership.specs import AGE, GENDER

_ROW = ["record_id", "createTime", "task", "result", "cameraId", "storeTime"]


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per record_id: the copy with the latest storeTime.

    Tied copies that still differ resolve to the smallest (createTime, task, result,
    cameraId), nulls first, text in binary order. One shuffle on record_id with a
    map-side partial aggregate, so re-delivered copies collapse before the shuffle.
    """
    pick = F.min(
        F.struct(
            (-F.unix_micros("storeTime")).alias("neg_store"),
            "createTime",
            "task",
            "result",
            "cameraId",
            "storeTime",
        )
    ).alias("v")
    best = records.groupBy("record_id").agg(pick)
    return best.select("record_id", *[F.col(f"v.{c}").alias(c) for c in _ROW[1:]])


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored version of every record id."""
    return latest_versions(read_records(spark, data_dir))


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids stored more than once: copies, distinct versions, first and last store."""
    # Identical copies collapse map-side in the first aggregate, so an id stored very
    # often costs one row per version in the shuffle; the second shuffle moves only the
    # id, the copy count and the store time of each version.
    # Long payloads are compared by their checksum, so only that is shuffled.
    long = F.length("result") > 64
    records = read_records(spark, data_dir).withColumns(
        {"checksum": F.when(long, F.sha2("result", 256)), "result": F.when(~long, F.col("result"))}
    )
    versions = records.groupBy(*_ROW, "checksum").agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("record_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("storeTime").alias("first_store"),
        F.max("storeTime").alias("last_store"),
    )
    return per_id.where(F.col("copies") >= 2)


def latest_for_report(records: DataFrame, spec) -> DataFrame:
    """The fields a report reads (createTime, task, result) of each record id's latest version.

    Picks the same winner as ``latest_versions`` wherever the report can tell the
    difference, but shuffles less: the payload travels only for rows of the report's
    task, and the camera is left out. Among tied versions of other tasks any winner is
    as good, since the report skips them; among tied versions of the report's task, the
    payload still breaks the tie, and versions equal up to the camera count the same.
    """
    payload = F.when(F.col("task") == F.lit(spec.task), F.col("result"))
    pick = F.min(
        F.struct(
            (-F.unix_micros("storeTime")).alias("neg_store"),
            "createTime",
            "task",
            payload.alias("result"),
        )
    ).alias("v")
    best = records.groupBy("record_id").agg(pick)
    return best.select(*[F.col(f"v.{c}").alias(c) for c in ("createTime", "task", "result")])


def dedup_gender_hourly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender report over the latest version of each record id."""
    latest = latest_for_report(read_records(spark, data_dir), GENDER)
    obs = dec.usable(latest, GENDER, on_error="drop")
    return rep.report(obs, GENDER)


def dedup_age_hourly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age report over the latest version of each record id."""
    latest = latest_for_report(read_records(spark, data_dir), AGE)
    obs = dec.usable(latest, AGE, on_error="drop")
    return rep.report(obs, AGE)
