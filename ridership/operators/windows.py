"""Hour-ordered computations without a global sort.

A trailing window over hourly rows is computed by letting every row contribute to the
hours it covers (an explode of a fixed, small width) and summing per target hour. The work
spreads over all tasks by hour; no single partition has to hold the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trailing_sums(
    hourly: DataFrame, hours: int, value_cols: list[str], hour: str = "hour"
) -> DataFrame:
    """For every row of ``hourly``, sums of ``value_cols`` over rows with hour in (h - hours, h].

    ``hourly`` holds one row per hour number. Every row contributes to the ``hours``
    target hours it covers; offset 0 marks the hours present, so the result needs no join
    back to the input and the input is computed once. Returns ``hour`` and one ``<col>``
    sum each.
    """
    offsets = F.sequence(F.lit(0), F.lit(hours - 1))
    spread = hourly.select(
        F.col(hour), F.explode(offsets).alias("_offset"), *[F.col(c) for c in value_cols]
    ).withColumn("_target", F.col(hour) + F.col("_offset"))
    sums = spread.groupBy("_target").agg(
        *[F.sum(c).alias(c) for c in value_cols],
        F.max((F.col("_offset") == 0).cast("int")).alias("_present"),
    )
    present = sums.where(F.col("_present") == 1)
    return present.select(F.col("_target").alias(hour), *value_cols)


def iso_weekday(day_number) -> F.Column:
    """ISO day of week (1 Monday .. 7 Sunday) of a day number since 1970-01-01 (a Thursday)."""
    return (F.pmod(day_number + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
