"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.llm.storage import written

#: Tasks over which the neighbours of one node are spread when they are hung elsewhere.
SPREAD = 8


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the links ``a``, ``b``.

    Every round hangs each node's neighbours, and the node itself, on the least of them,
    so a component shrinks to a star around its least node in about as many rounds as the
    logarithm of its diameter. The neighbours of one node, which may be most of a table, are
    spread over ``SPREAD`` tasks or more.
    """
    part = F.pmod(F.xxhash64("b"), F.lit(SPREAD))
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<bigint>"))
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        spread = least.withColumn("part", parts)
        hung = both.withColumn("part", part).join(spread, ["a", "part"]).select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        after = written(hung.where("a > b").distinct(), "links")
        centres = after.join(after.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        several = after.groupBy("a").count().where("count > 1")
        links = after
        if centres.isEmpty() and several.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
