"""Report keys and selected hours do not depend on the session time zone."""

import pytest

from ridership.plans import jobs, records, reports

JOBS = [reports.gender_hourly_shares, reports.gender_report_local_zone, records.day_key, records.format_time, jobs.gender_hourly_job]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_any_session_zone(spark, sf001, job):
    key = "spark.sql.session.timeZone"
    rows = {}
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set(key, zone)
            rows[zone] = sorted(map(tuple, job(spark, sf001).collect()))
    finally:
        spark.conf.set(key, "UTC")
    assert rows["UTC"] and rows["UTC"] == rows["America/Los_Angeles"] == rows["Asia/Kolkata"]
