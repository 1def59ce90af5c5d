"""Positions of regular expression matches, from built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gaps(text: Column, pattern: str, found: Column) -> Column:
    """The texts before, between and after the matches ``found`` of ``pattern``."""
    return F.when(F.size(found) > 0, F.split(text, pattern, -1)).otherwise(F.array(text))


def match_starts(between: Column, found: Column) -> Column:
    """The start of each match, in code points, given its ``gaps``."""
    step = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda g, m: F.struct(F.length(g).alias("g"), F.length(m).alias("m")))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(
        step,
        first,
        lambda acc, x: F.struct(
            (acc["at"] + x["g"] + x["m"]).alias("at"),
            F.concat(acc["starts"], F.array(acc["at"] + x["g"])).alias("starts"),
        ),
        lambda acc: acc["starts"],
    )
