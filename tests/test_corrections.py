"""Corrections and catch-up replace the messages they must and leave the others alone."""

import os

import pytest
from pyspark.errors import PySparkException

from ridership.operators.sinks import read_outbox
from ridership.plans.corrections import broker_catchup_publish, late_correction_messages
from ridership.plans.jobs import gender_hourly_job
from ridership.plans.reports import gender_hourly_shares
from tests.made_up import gender, records


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_only_changed_hours_are_replaced(spark, tmp_path):
    folder, outbox = str(tmp_path / "tables"), str(tmp_path / "outbox")
    table = f"{folder}/recognize_result.parquet"
    records(spark, [gender(1, "2025-03-10 08:00:00", 3), gender(2, "2025-03-10 09:00:00", 4)]).write.parquet(table)
    for run in ("17:00:00", "18:00:00"):
        gender_hourly_job(spark, folder, as_of=f"2025-03-10 {run}", outbox=outbox)
    before = _files(outbox)
    late = [
        gender(3, "2025-03-10 08:30:00", 5, "2025-03-10 17:00:00"),
        gender(4, "2025-03-10 09:30:00", 0, "2025-03-12 00:00:00"),  # counts nobody
        gender(5, "2025-03-10 10:30:00", 6, "2025-03-12 00:00:00"),  # an hour that had no message
        gender(6, "2025-03-10 09:45:00", 6, "2025-03-31 00:00:00"),  # left to the next correction
    ]
    records(spark, late).write.mode("append").parquet(table)
    sent = late_correction_messages(spark, folder, outbox=outbox).collect()
    assert sorted(r["hour_start"].hour for r in sent) == [8, 10]
    after = _files(outbox)
    kept = [f for f in before if "T09" in f]
    assert kept and all(after[f] == before[f] for f in kept)
    people = sorted(r["body"].split('"peopleNum":')[1].split(",")[0] for r in read_outbox(spark, outbox).collect())
    assert people == ["4", "6", "8"]


def test_hours_in_the_broker_log_are_not_published_again(spark, sf001, tmp_path):
    outbox = str(tmp_path / "outbox")
    sent = broker_catchup_publish(spark, sf001, outbox=outbox)
    assert sent.count() == read_outbox(spark, outbox).count() > 0


@pytest.mark.parametrize("payload", ["male:x,female:1", "male:9223372036854775807,female:1"])
def test_a_malformed_payload_stops_the_hourly_job_but_no_report(spark, tmp_path, payload):
    """Also counts that fit a long, but whose sum doesn't."""
    folder = str(tmp_path)
    bad = (2, "2025-03-10 08:10:00", "gender", payload, "test-car01", "2025-03-10 08:10:00")
    records(spark, [gender(1, "2025-03-10 08:00:00", 3), bad]).write.parquet(f"{folder}/recognize_result.parquet")
    with pytest.raises(PySparkException, match="malformed gender payload"):
        gender_hourly_job(spark, folder, as_of="2025-03-10 17:00:00")
    sent = gender_hourly_job(spark, folder, as_of="2025-03-10 17:00:00", on_error="drop").collect()
    assert '"peopleNum":3' in sent[0]["body"]
    assert [r["peopleNum"] for r in gender_hourly_shares(spark, folder).collect()] == [3]
