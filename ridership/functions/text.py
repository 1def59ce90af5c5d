"""Message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_json(*columns: str) -> Column:
    """Compact JSON object of the named columns, keys in the given order.

    Longs are plain integers and doubles are written as Java writes them, with a fraction
    part (``0.0``, ``0.58``), which is the body format of the hourly messages.
    """
    return F.to_json(F.struct(*[F.col(c) for c in columns]))
