"""Jobs by place: reports per building, elevator rides, lifts in use and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.operators import decode as dec
from ridership.operators import filters
from ridership.operators import reports as rep
from ridership.operators.occupancy import most_at_once
from ridership.operators.places import installation_periods, with_place
from ridership.operators.rides import group_rides, sightings
from ridership.operators.segments import with_segment
from ridership.sources import Tables, read_installs, read_records
from ridership.specs import AGE, GENDER
from ridership.workspace import write_table


#: Rows that one task puts in order, so that its memory doesn't grow with the table.
TASK_ROWS = 500_000


def _partitions(rows: DataFrame) -> int:
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))


def _periods(spark: SparkSession, data_dir: Tables) -> DataFrame:
    return write_table(installation_periods(read_installs(spark, data_dir)), "installation_periods")


def site_hourly_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender and the age report side by side for every building.

    A record counts where its camera hung when it saw the passengers; records without a
    known place form a group of their own, so over all sites the people add up to those of
    the joined report.
    """
    return rep.side_by_side(with_place(read_records(spark, data_dir), _periods(spark, data_dir)), ("site",))


def elevator_rides(spark: SparkSession, data_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Each camera's rides, in which passengers seen several times count once."""
    records = read_records(spark, data_dir)
    seen = write_table(sightings(records, _partitions(records)), "sightings")
    return group_rides(seen, gap_seconds, partitions=_partitions(seen))


def site_lift_peaks(spark: SparkSession, data_dir: Tables, gap_seconds: int = 60) -> DataFrame:
    """Per building and UTC day, how many lifts were in use, how many of them at once, and when first.

    A lift is in use from the first to the last sighting of a ride, whichever of its cameras
    saw it. Rides of cameras without a known place are left out.
    """
    rides = write_table(elevator_rides(spark, data_dir, gap_seconds), "elevator_rides")
    placed = with_place(rides, _periods(spark, data_dir), "ride_start").where("site is not null")
    peaks = most_at_once(placed, "site", "elevator", "ride_start", "ride_end", _partitions(rides))
    return peaks.select("site", "day", F.col("used").alias("lifts_used"), F.col("peak").alias("peak_lifts"), "peak_at")


def place_audiences(records: DataFrame, periods: DataFrame, min_people: int = 20) -> DataFrame:
    """Each installation's people by report and their shares, over all time.

    An installation needs ``min_people`` in the gender records and in the age records. Shares
    are ratios of its sums and aren't rounded.
    """
    specs = (GENDER, AGE)
    placed = with_place(filters.with_time(records), periods).where("install_id is not null")
    place = ("install_id", "site", "elevator")
    rows = dec.decode_by_task(placed, specs, keep=(*place, "task"))
    slot, people = dec.slot_people(max(len(s.fields) for s in specs))
    sums = {f"{s.task}_people": F.sum(F.when(F.col("task") == s.task, people)) for s in specs}
    shares = {}
    for spec in specs:
        for i, f in enumerate(spec.fields):
            sums[f.total] = F.sum(F.when(F.col("task") == spec.task, slot[i]))
            shares[f.share] = F.col(f.total) / F.col(f"{spec.task}_people")
    del shares["femalePercent"]  # the rest of the male share
    totals = rows.groupBy(*place).agg(*[total.alias(name) for name, total in sums.items()])
    counted = totals.where((F.col("gender_people") >= min_people) & (F.col("age_people") >= min_people))
    return counted.select(*place, "gender_people", "age_people", *[share.alias(name) for name, share in shares.items()])


def place_audience_segments(spark: SparkSession, data_dir: Tables, segments: int = 5, min_people: int = 20) -> DataFrame:
    """The places of cameras in segments with alike audiences by gender and age.

    A camera that moved counts for each place with what it saw there.
    """
    places = write_table(place_audiences(read_records(spark, data_dir), _periods(spark, data_dir), min_people), "place_audiences")
    return with_segment(places, [c for c in places.columns if c.endswith("Percent")], segments, "install_id")
