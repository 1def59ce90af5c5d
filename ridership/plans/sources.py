"""Jobs that bring the stored records and the document exports together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions.payload import INTEGER_PATTERN, payload_tokens
from ridership.operators import decode as dec
from ridership.operators.export import flatten_export
from ridership.operators.overlap import documents_on_both_sides, without_stored
from ridership.sources import Tables, read_export, read_records, source_of
from ridership.specs import GENDER
from ridership.workspace import run_dir

EXPORTS = ("recognize_export", "recognize_export_main")


def read_exports(spark: SparkSession, tables: Tables) -> DataFrame:
    """The rows of all document exports in the record layout, repeated ones included."""
    first, *others = (flatten_export(read_export(spark, source_of(tables, name))) for name in EXPORTS)
    for other in others:
        first = first.unionByName(other)
    return first


def records_unified_load(spark: SparkSession, data_dir: Tables, table: str | None = None) -> DataFrame:
    """One record table of the stored records and those export documents that repeat none.

    Stored rows stay as they are. An export document counts once, and not at all if a
    stored row has its camera, time and payload. The reports can read the written table; a
    rerun replaces it.
    """
    path = table or run_dir(spark, "unified_records")
    fields = ["record_id", "createTime", "task", "result", "cameraId"]
    stored = read_records(spark, data_dir)
    added = without_stored(read_exports(spark, data_dir).distinct(), stored)
    rows = stored.withColumn("record_id", F.col("record_id").cast("string")).select(F.lit("stored").alias("source"), *fields)
    rows = rows.unionByName(added.select(F.lit("export").alias("source"), *fields))
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def export_overlap_report(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Documents that stand both among the stored records and in the exports.

    ``people_again`` is what a gender report over both sides would count a second time.
    """
    both = documents_on_both_sides(read_records(spark, data_dir), read_exports(spark, data_dir))
    people = F.col("maleNum") + F.col("femaleNum")
    again = F.when(F.col("valid") & (F.col("stored_gender") > 0), people * F.col("export_gender"))
    return dec.decode(both, GENDER).select(
        "cameraId",
        "createTime",
        "result",
        "stored_rows",
        "export_rows",
        F.coalesce(again, F.lit(0)).cast("long").alias("people_again"),
    )


def payload_layout_profile(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """The labels found at each token position of every source's payloads, and their numbers.

    Reports decode payloads by token position and label width; this shows whether these
    still fit what the cameras send. A label is a token's text up to its last colon.
    Only labels and counts are shuffled, never the payloads.
    """
    rows = None
    for name in ("recognize_result", *EXPORTS):
        read = read_records(spark, data_dir) if name == "recognize_result" else flatten_export(read_export(spark, source_of(data_dir, name)))
        part = read.where("result is not null").select(F.lit(name).alias("source"), "task", F.posexplode(payload_tokens("result")).alias("place", "token"))
        rows = part if rows is None else rows.unionByName(part)
    labelled = rows.withColumn("label", F.regexp_extract("token", r"(?s)\A.*:", 0))
    value = F.substr(F.col("token"), F.length("label") + 1)
    numbered = labelled.withColumn("number", F.when(value.rlike(INTEGER_PATTERN), value.try_cast("long")))
    found = numbered.groupBy("source", "task", (F.col("place") + 1).alias("position"), "label").agg(
        F.count(F.lit(1)).alias("tokens"), F.count("number").alias("integers"), F.min("number").alias("min_value"), F.max("number").alias("max_value")
    )
    width = F.length("label").alias("prefix_width")
    return found.select("source", "task", "position", "label", "tokens", width, "integers", "min_value", "max_value")
