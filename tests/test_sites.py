"""Places of cameras that moved, and rides across blocks of time."""

import re

import pytest
from pyspark.sql import functions as F

from ridership import schemas
from ridership.functions.timekeys import utc_timestamp
from ridership.operators import places
from ridership.operators.rides import group_rides, sightings
from ridership.plans.analysis import demographics_hourly_joined
from ridership.plans import sites
from ridership.plans.sites import elevator_rides, site_hourly_demographics, site_lift_peaks
from tests.made_up import gender, records


def _day(d):
    return d and utc_timestamp(f"2025-03-{d:02} 00:00:00")


@pytest.mark.parametrize("limit", [0, places.MAX_BROADCAST_PERIODS])
def test_the_latest_installation_counts(spark, monkeypatch, limit):
    """Also where the periods are too many to broadcast."""
    monkeypatch.setattr(places, "MAX_BROADCAST_PERIODS", limit)
    # Made-up installations: an old one that was never closed, one within it, and two of one day.
    rows = [(1, "a", "north", 1, None), (2, "a", "south", 5, 9), (3, "b", "east", 2, 4), (4, "b", "west", 2, 3), (5, "c", "north", 9, 3)]
    installs = spark.createDataFrame([(i, c, s, f"lift-{i}", _day(a), _day(b)) for i, c, s, a, b in rows], schemas.INSTALLS)
    seen = [("a", 1), ("a", 4), ("a", 5), ("a", 9), ("b", 1), ("b", 2), ("b", 3), ("b", 4), ("c", 9), (None, 2)]
    sightings = spark.createDataFrame([(c, _day(d)) for c, d in seen], "cameraId string, createTime timestamp")
    placed = places.with_place(sightings, places.installation_periods(installs)).collect()
    got = {(r["cameraId"], r["createTime"].day): r["site"] for r in placed}
    assert len(placed) == len(seen)
    assert [got[s] for s in seen] == ["north", "north", "south", "north", None, "west", "east", None, None, None]


def test_people_of_all_sites_add_up_to_the_joined_report(spark, sf001):
    by_site = site_hourly_demographics(spark, sf001)
    keys = ["time_day", "time_hour"]
    added = by_site.groupBy(*keys).agg(F.sum("gender_people"), F.sum("age_people"))
    whole = demographics_hourly_joined(spark, sf001).select(*keys, "gender_people", "age_people")
    assert sorted(map(tuple, added.collect())) == sorted(map(tuple, whole.collect()))
    assert by_site.select("site").distinct().count() > 2


def test_a_ride_goes_on_across_blocks(spark):
    seen = [("08:58:50", 1), ("08:59:30", 4), ("09:00:29", 2), ("09:01:28", 2), ("09:02:28", 7), ("09:30:00", 1), ("09:30:59", 1), ("10:00:00", 3)]
    rows = [gender(i, f"2025-03-10 {t}", people) for i, (t, people) in enumerate(seen)]
    rows += [rows[1], gender(20, "2025-03-10 08:59:31", 0), gender(21, "2025-03-10 08:59:31", 9, camera="TEST-car01"), gender(22, None, 9, "2025-03-10 09:00:00")]
    for block in (30, 600, 3600):
        rides = group_rides(sightings(records(spark, rows)), 60, block).where("cameraId = 'test-car01'").orderBy("ride_start")
        got = [(f"{r['ride_start']:%H:%M:%S}", f"{r['ride_end']:%H:%M:%S}", r["sightings"], r["people"]) for r in rides.collect()]
        assert got == [("08:58:50", "09:01:28", 4, 4), ("09:02:28", "09:02:28", 1, 7), ("09:30:00", "09:30:59", 2, 1), ("10:00:00", "10:00:00", 1, 3)]


def test_rides_do_not_depend_on_the_blocks(spark, sf0001):
    whole = sorted(map(tuple, elevator_rides(spark, sf0001).collect()))
    from ridership.sources import read_records

    assert whole == sorted(map(tuple, group_rides(sightings(read_records(spark, sf0001)), 60, 100).collect()))


def test_rides_are_dealt_to_more_tasks_as_records_grow(spark, sf0001, monkeypatch):
    """With few rows a task, and the same rides and peaks."""
    rides, peaks = (sorted(map(tuple, q(spark, sf0001).collect())) for q in (elevator_rides, site_lift_peaks))
    monkeypatch.setattr(sites, "TASK_ROWS", 50)
    found = elevator_rides(spark, sf0001)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    dealt = [int(n) for n in re.findall(r"RepartitionByExpression \[cameraId.*?\], (\d+)", plan)]
    assert dealt and min(dealt) > spark.sparkContext.defaultParallelism
    assert sorted(map(tuple, found.collect())) == rides
    assert sorted(map(tuple, site_lift_peaks(spark, sf0001).collect())) == peaks
