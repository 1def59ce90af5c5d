"""Bounded-memory summaries.

``heavy_hitters`` finds the frequent keys of a column in one aggregate: every task builds
a frequent-items sketch (``approx_top_k``) of at most ``max_items`` counters, the
sketches merge in the final aggregate, and the row count comes from the same pass. The
memory per task is fixed however many distinct keys or rows there are, and a key holding
a third of all rows is just one counter.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counters kept per sketch, a power of two as the sketch's map needs. A frequent-items
# sketch of this size misestimates any key's count by at most 3.5 / MAX_ITEMS of all
# rows (about 0.02%); ERROR_BOUND rounds that up.
MAX_ITEMS = 16_384
ERROR_BOUND = 4.0 / MAX_ITEMS


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Keys of ``column`` holding at least ``min_share`` of the non-null rows.

    Every key at or above ``min_share`` is returned; no key below
    ``min_share - 2 * ERROR_BOUND`` is. ``share_est`` lies within ``ERROR_BOUND`` of the
    exact share. Columns: ``column``, ``share_est``.
    """
    k = math.ceil(2 / min_share)
    key = F.col(column).cast("string")
    summary = df.where(key.isNotNull()).agg(
        F.expr(f"approx_top_k(CAST(`{column}` AS STRING), {k}, {MAX_ITEMS})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    items = summary.select(F.explode("top").alias("t"), "total")
    share = F.col("t.count") / F.col("total")
    return items.where(share >= F.lit(min_share - ERROR_BOUND)).select(
        F.col("t.item").alias(column), share.alias("share_est")
    )
