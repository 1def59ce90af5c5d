"""Shares as exactly rounded ratios.

A share is ``count / total`` rounded half away from zero to two decimals. The rounding is
done on the exact ratio in integer arithmetic, so a tie such as 23/40 = 0.575 always gives
0.58 regardless of how the quotient would be represented as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_share(count: Column | str, total: Column | str, places: int = 2) -> Column:
    """``count / total`` rounded half away from zero; null when ``total`` is 0 or null."""
    n = _col(count).cast("decimal(38,0)")
    d = _col(total).cast("decimal(38,0)")
    scale = 10**places
    num = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    den = F.abs(d) * F.lit(2)
    magnitude = ((num - F.pmod(num, den)) / den).cast("long")
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def zero_safe_share(count: Column | str, total: Column | str, places: int = 2) -> Column:
    """``rounded_share`` with 0.0 where the total is zero, as published reports carry it."""
    return F.coalesce(rounded_share(count, total, places), F.lit(0.0))
