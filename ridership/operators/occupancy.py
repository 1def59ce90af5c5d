"""How many things were in use at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridership.functions.timekeys import MICROS_PER_HOUR, floor_div

MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _daily(uses: DataFrame, start: str, end: str) -> DataFrame:
    """``uses`` cut at midnight (UTC): ``_day``, and ``_from`` and ``_to`` in microseconds, both included."""
    first, last = F.unix_micros(start), F.unix_micros(end)
    days = uses.withColumn("_day", F.explode(F.sequence(floor_div(first, MICROS_PER_DAY), floor_div(last, MICROS_PER_DAY))))
    midnight = F.col("_day") * F.lit(MICROS_PER_DAY)
    return days.withColumns({"_from": F.greatest(first, midnight), "_to": F.least(last, midnight + F.lit(MICROS_PER_DAY - 1))})


def most_at_once(uses: DataFrame, group: str, thing: str, start: str, end: str, partitions: int | None = None) -> DataFrame:
    """Per ``group`` and UTC ``day``: things ``used``, the ``peak`` of things at one moment, and ``peak_at``.

    A thing is in use from ``start`` to ``end`` of each of its rows, both included. Rows of one
    thing that overlap are merged first, so it counts once at any moment. ``peak_at`` is the
    first moment of the day with that number.

    Rows are put in order per thing and day, and the merged ones per group and day. Rides of
    a camera lie at least a minute apart, so a lift has at most 1440 a day and camera. With
    ``partitions``, the days of all groups are dealt to so many tasks once, for every step.
    """
    days = _daily(uses, start, end).select(group, "_day", thing, "_from", "_to")
    if partitions:
        days = days.repartition(partitions, group, "_day")
    of_thing = Window.partitionBy(group, "_day", thing).orderBy("_from", "_to")
    before = F.max("_to").over(of_thing.rowsBetween(Window.unboundedPreceding, -1))
    opens = days.withColumn("_before", before).withColumn("_opens", F.when(F.col("_from") <= F.col("_before"), 0).otherwise(1))
    spans = opens.withColumn("_span", F.sum("_opens").over(of_thing.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy(group, "_day", thing, "_span").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    begins = F.struct(F.col("_from").alias("at"), F.lit(1).alias("change"), (F.col("_span") == 1).cast("int").alias("first"))
    ends = F.struct((F.col("_to") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("first"))
    changes = merged.select(group, "_day", F.inline(F.array(begins, ends)))
    moments = changes.groupBy(group, "_day", "at").agg(F.sum("change").alias("change"), F.sum("first").alias("first"))
    running = moments.withColumn("_now", F.sum("change").over(Window.partitionBy(group, "_day").orderBy("at")))
    peak = F.max(F.struct("_now", (-F.col("at")).alias("ago")))
    found = running.groupBy(group, "_day").agg(F.sum("first").alias("used"), peak.alias("p"))
    return found.select(
        group,
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        "used",
        F.col("p._now").alias("peak"),
        F.timestamp_micros(-F.col("p.ago")).alias("peak_at"),
    )
