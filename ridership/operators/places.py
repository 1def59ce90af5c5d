"""Where cameras hung when they saw something.

Installations may overlap, as old ones are not always closed. They are first resolved into
periods that don't, so that every sighting belongs to one place at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Largest number of periods broadcast to every task. Beyond it, records and periods are
#: joined by a shuffle that spreads each camera over ``SPREAD`` tasks.
MAX_BROADCAST_PERIODS = 200_000
SPREAD = 64


def installation_periods(installs: DataFrame) -> DataFrame:
    """``cameraId``, ``since``, ``until``, ``install_id``, ``site`` and ``elevator``, without overlaps.

    Of several installations that cover a moment the one installed last counts, then the
    larger ``install_id``. ``until`` is excluded, and null while the camera hangs there. A
    camera has few installations, so each one's moments of change are compared with them.
    """
    changes = installs.select("cameraId", F.explode(F.array("installed_at", "removed_at")).alias("since"))
    changes = changes.where(F.col("since").isNotNull()).distinct()
    pieces = changes.withColumn("until", F.lead("since").over(Window.partitionBy("cameraId").orderBy("since")))
    covers = (F.col("installed_at") <= F.col("since")) & (F.col("removed_at").isNull() | (F.col("removed_at") > F.col("since")))
    covering = pieces.join(installs, "cameraId").where(covers)
    last = F.max_by(F.struct("install_id", "site", "elevator"), F.struct("installed_at", "install_id")).alias("place")
    return covering.groupBy("cameraId", "since", "until").agg(last).select("cameraId", "since", "until", "place.*")


def with_place(rows: DataFrame, periods: DataFrame, at: str = "createTime") -> DataFrame:
    """``rows`` with the ``install_id``, ``site`` and ``elevator`` where their ``cameraId`` hung at the time ``at``.

    All are null for rows without a camera or a fitting period. ``periods`` don't overlap,
    so no row is repeated; it is read twice and best written before.
    """
    held = periods.select(F.col("cameraId").alias("_camera"), "since", "until", "install_id", "site", "elevator")
    fits = (F.col("cameraId") == F.col("_camera")) & (F.col(at) >= F.col("since")) & (F.col("until").isNull() | (F.col(at) < F.col("until")))
    if periods.count() <= MAX_BROADCAST_PERIODS:
        return rows.join(F.broadcast(held), fits, "left").drop("_camera", "since", "until")
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(at), F.lit(SPREAD)))
    spread = held.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<bigint>")))
    joined = dealt.join(spread, fits & (F.col("_part") == F.col("_copy")), "left")
    return joined.drop("_camera", "since", "until", "_part", "_copy")
