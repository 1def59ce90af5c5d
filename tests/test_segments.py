"""Places with alike audiences end up in one segment."""

import math

import pytest

from ridership.operators.segments import with_segment
from ridership.plans.sites import place_audience_segments


def _check(rows, columns, count):
    """No row is nearer to another segment's mean than to its own, but for the stated slack."""
    groups = {}
    for r in rows:
        groups.setdefault(r["segment"], []).append([r[c] for c in columns])
    different = len({tuple(r[c] for c in columns) for r in rows})
    assert sorted(groups) == list(range(1, min(count, different) + 1))
    means = {s: [sum(v) / len(v) for v in zip(*points)] for s, points in groups.items()}
    for own, points in groups.items():
        for other in set(groups) - {own}:
            slack = 0.01 * math.dist(means[own], means[other])
            assert all(math.dist(p, means[own]) <= math.dist(p, means[other]) + slack for p in points)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_places_are_nearest_to_their_own_segment(spark, request, tables):
    found = place_audience_segments(spark, request.getfixturevalue(tables))
    shares = [c for c in found.columns if c.endswith("Percent")]
    rows = found.collect()
    assert len(shares) == 8 and len(rows) > 20
    assert all(r["gender_people"] >= 20 and r["age_people"] >= 20 for r in rows)
    assert all(abs(sum(r[c] for c in shares[1:]) - 1) < 1e-9 for r in rows)
    _check(rows, shares, 5)


@pytest.mark.parametrize("different", [0, 1, 3, 5, 40])
def test_no_segment_is_empty(spark, different):
    """Also with a single far row, and with fewer different rows than segments."""
    points = [(i, (i % different) ** 2 / 7, 0.1 * (i % different % 3)) for i in range(4 * different)]
    rows = with_segment(spark.createDataFrame(points, "id int, x double, y double"), ["x", "y"], 5, "id").collect()
    assert len(rows) == len(points)
    if rows:
        _check(rows, ["x", "y"], 5)
