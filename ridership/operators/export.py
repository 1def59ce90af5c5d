"""The extended-JSON document export, flattened to the raw record layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_export(export: DataFrame) -> DataFrame:
    """record_id from ``_id.$oid``, createTime from ``createTime.$date``; other fields as is."""
    return export.select(
        F.col("_id").getField("$oid").alias("record_id"),
        F.col("createTime").getField("$date").alias("createTime"),
        "task",
        "result",
        "cameraId",
    )
