"""Documents that several record sources hold, compared by camera, time and payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest payload that is compared, and shuffled, as it is.
SHORT = 64


def payload_key(result: str = "result") -> Column:
    """A payload, or the SHA-256 checksum of one of over ``SHORT`` characters.

    Payloads can hold a whole face vector, so that comparing them would shuffle most of a
    table. A checksum is longer than any short payload and so equals none.
    """
    return F.when(F.length(result) > SHORT, F.concat(F.lit("sha256:"), F.sha2(result, 256))).otherwise(F.col(result))


def without_stored(export: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``export`` whose camera, time and payload no row of ``stored`` has.

    A null equals nothing, so rows with one stay. ``stored`` is reduced to distinct keys
    before it is shuffled.
    """
    keys = ["cameraId", "createTime", "_payload"]
    known = stored.select("cameraId", "createTime", payload_key().alias("_payload"))
    known = known.where("cameraId is not null and createTime is not null and _payload is not null").distinct()
    return export.withColumn("_payload", payload_key()).join(known, keys, "left_anti").select(*export.columns)


def documents_on_both_sides(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Each document that both sides hold, with its rows there and those of the gender task.

    Columns: ``cameraId``, ``createTime``, ``result``, ``stored_rows``, ``export_rows``,
    ``stored_gender``, ``export_gender``. One aggregate counts both sides at once, so rows
    that repeat never multiply; only exports carry their payloads along.
    """
    exported = F.col("_export")
    gender = F.col("task").eqNullSafe(F.lit("gender"))

    def side(rows: DataFrame, is_export: bool) -> DataFrame:
        text = F.col("result") if is_export else F.lit(None).cast("string")
        return rows.select("cameraId", "createTime", "task", payload_key().alias("_payload"), text.alias("result"), F.lit(is_export).alias("_export"))

    both = side(stored, False).unionByName(side(export, True))
    known = both.where("cameraId is not null and createTime is not null and _payload is not null")
    counts = known.groupBy("cameraId", "createTime", "_payload").agg(
        F.max("result").alias("result"),
        F.count_if(~exported).alias("stored_rows"),
        F.count_if(exported).alias("export_rows"),
        F.count_if(~exported & gender).alias("stored_gender"),
        F.count_if(exported & gender).alias("export_gender"),
    )
    return counts.where("stored_rows > 0 and export_rows > 0").drop("_payload")
