"""Rows are chosen by their decoded counts without decoding them again."""

import pytest

from ridership.operators.rides import sightings
from ridership.plans.records import age_observations, gender_observations, people_total
from ridership.sources import read_records
from ridership.specs import AGE, GENDER


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (age_observations, len(AGE.fields)),
        (gender_observations, len(GENDER.fields)),
        (people_total, len(AGE.fields) + len(GENDER.fields)),
        (lambda spark, tables: sightings(read_records(spark, tables)), len(AGE.fields) + len(GENDER.fields)),
    ],
)
def test_a_payload_is_decoded_once(spark, sf0001, query, fields):
    """A count is checked by a pattern, named once for its value and once for whether it is there."""
    plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("RLIKE") <= 2 * fields
