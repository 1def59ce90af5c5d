"""Elevator rides: runs of a camera's sightings that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridership.functions.timekeys import floor_div
from ridership.operators import decode as dec
from ridership.specs import AGE, GENDER

#: Length of the blocks of time in which sightings are first put together.
BLOCK_SECONDS = 3600


def sightings(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """``cameraId``, ``createTime`` and ``people`` of each record that counted somebody.

    Of a record stored several times the latest version counts. Payloads of other tasks
    stay where they are: among such versions, which are skipped anyway, any will do.
    With ``partitions``, records are dealt to so many tasks before versions are compared,
    which takes a sort: otherwise each task that reads them sorts all it has read.
    """
    specs = (GENDER, AGE)
    payload = F.when(F.col("task").isin(*[s.task for s in specs]), F.col("result"))
    version = F.struct((-F.unix_micros("storeTime")).alias("stored"), "createTime", "task", payload.alias("result"), "cameraId")
    versions = records.select("record_id", version.alias("v"))
    if partitions:
        versions = versions.repartition(partitions, "record_id")
    latest = versions.groupBy("record_id").agg(F.min("v").alias("v")).select("v.createTime", "v.task", "v.result", "v.cameraId")
    timed = latest.where("createTime is not null and cameraId is not null")
    rows = dec.decode_by_task(timed, specs, keep=("task", "cameraId", "createTime"))
    _, people = dec.slot_people(max(len(s.fields) for s in specs))
    return dec.where_decoded(rows.select("cameraId", "createTime", people.alias("people")), F.col("people") > 0)


def _rides(parts: DataFrame, window, gap_seconds: int, keys: tuple[str, ...], keep: tuple = ()) -> DataFrame:
    """Merge rows (start, end, sightings, people) that begin less than the gap after the one before."""
    gap = F.lit(gap_seconds * 1_000_000)
    pause = F.unix_micros("ride_start") - F.unix_micros(F.lag("ride_end").over(window))
    starts = F.when(pause < gap, 0).otherwise(1)
    numbered = parts.withColumn("_starts", starts).withColumn("_ride", F.sum("_starts").over(window))
    return numbered.groupBy(*keys, "_ride", *keep).agg(
        F.min("ride_start").alias("ride_start"),
        F.max("ride_end").alias("ride_end"),
        F.sum("sightings").alias("sightings"),
        F.max("people").alias("people"),
    )


def group_rides(seen: DataFrame, gap_seconds: int = 60, block_seconds: int = BLOCK_SECONDS, partitions: int | None = None) -> DataFrame:
    """Rides: ``cameraId``, ``ride_start``, ``ride_end``, ``sightings`` and ``people``.

    A sighting less than ``gap_seconds`` after the one before belongs to the same ride;
    ``people`` is the most that one of its sightings counted. Sightings are first grouped
    within a camera's blocks of time, which spreads a busy camera over many tasks. Only
    rides that come closer than the gap to a border of their block can go on in another one,
    so only those are put in order per camera. Blocks are dealt to ``partitions`` tasks, or to
    as many as Spark chooses.
    """
    block = floor_div(F.unix_micros("createTime"), block_seconds * 1_000_000)
    rows = seen.select(
        "cameraId",
        block.alias("_block"),
        F.col("createTime").alias("ride_start"),
        F.col("createTime").alias("ride_end"),
        F.lit(1).cast("long").alias("sightings"),
        "people",
    )
    if partitions:
        rows = rows.repartition(partitions, "cameraId", "_block")
    within = Window.partitionBy("cameraId", "_block").orderBy("ride_start")
    parts = _rides(rows, within, gap_seconds, ("cameraId", "_block"))
    begin, gap = F.col("_block") * F.lit(block_seconds * 1_000_000), F.lit(gap_seconds * 1_000_000)
    early = F.unix_micros("ride_start") < begin + gap
    late = F.unix_micros("ride_end") > begin + F.lit(block_seconds * 1_000_000) - gap
    parts = parts.withColumn("_edge", early | late)
    columns = ["cameraId", "ride_start", "ride_end", "sightings", "people"]
    edges = parts.where("_edge").select(*columns)
    merged = _rides(edges, Window.partitionBy("cameraId").orderBy("ride_start"), gap_seconds, ("cameraId",))
    return parts.where("not _edge").select(*columns).unionByName(merged.select(*columns))
