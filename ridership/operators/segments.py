"""Groups of alike rows, by the distance between some of their columns."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distances up to this are differences of rounding.
SAME = 1e-12


def _distances(columns: list[str], centres: list[tuple[float, ...]]) -> Column:
    """The distance of a row to each centre."""
    squares = [[(F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(columns, centre)] for centre in centres]
    return F.array(*[F.sqrt(sum(row[1:], row[0])) for row in squares])


def with_segment(rows: DataFrame, columns: list[str], count: int, key: str, slack: float = 0.01, max_rounds: int = 1000) -> DataFrame:
    """``rows`` with ``segment``, from 1 to ``count``: the group whose mean is nearest to the row.

    k-means with means over all rows. It starts from one group; the row farthest from its
    centre founds the next one, and again wherever a group runs empty, so there are fewer
    than ``count`` groups only if fewer rows differ; of equally far ones the larger ``key``
    does. It ends when no row can be nearer to the mean of another group than to that of
    its own by more than ``slack`` times the distance of the two.

    ``rows`` are read once a round and best written before; ``columns`` must not be null. Only
    the means come to the driver.
    """
    centres = [(0.0,) * len(columns)]
    for _ in range(max_rounds):
        measured = rows.select(key, *columns, _distances(columns, centres).alias("_d")).withColumn("_near", F.array_min("_d"))
        groups = measured.groupBy(F.array_position("_d", F.col("_near")).alias("segment")).agg(
            F.array(*[F.avg(c) for c in columns]).alias("mean"),
            F.max(F.struct("_near", key, F.array(*columns).alias("at"))).alias("farthest"),
        )
        found = groups.orderBy("segment").collect()
        if not found:
            break
        means = [tuple(g["mean"]) for g in found]
        moved = max(math.dist(centres[g["segment"] - 1], mean) for g, mean in zip(found, means))
        farthest = max(g["farthest"] for g in found)
        if len(means) < count and farthest["_near"] > SAME:
            centres = [*means, tuple(farthest["at"])]
            continue
        apart = min((math.dist(a, b) for i, a in enumerate(means) for b in means[:i]), default=math.inf)
        # A row nearest to its old centre is at most twice the move nearer to another new one.
        if len(means) == len(centres) and 2 * moved <= max(slack * apart, SAME):
            break
        centres = means
    else:
        raise RuntimeError(f"the groups still change after {max_rounds} rounds")
    near = _distances(columns, centres)
    return rows.withColumn("segment", F.array_position(near, F.array_min(near)).cast("int"))
