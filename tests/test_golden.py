"""Reports, messages and the hourly jobs on hand-made records with known results."""

import glob
import json
import os

import pytest

from ridership.plans import jobs, messaging, reports
from tests.golden import AGE_BODY, GENDER_BODIES, GOLDEN, write_records


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_records(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN)


def test_gender_report(spark, golden):
    rows = {tuple(r) for r in reports.gender_hourly_shares(spark, golden).collect()}
    assert rows == {
        ("2024-01-15", " 07", 18, 9, 9, 0.5, 0.5),
        ("2024-01-15", " 08", 40, 23, 17, 0.58, 0.43),
        ("2024-01-15", " 09", 0, 0, 0, 0.0, 0.0),
        ("2024-01-16", " 08", 3, 1, 2, 0.33, 0.67),
    }


def test_message_bodies(spark, golden):
    got = messaging.route_messages(spark, golden).collect()
    gender = {r["body"] for r in got if r["routing_key"] == "sexPercentOfHour"}
    age = [r["body"] for r in got if r["routing_key"] == "agePercentOfHour"]
    assert gender == GENDER_BODIES
    assert age == [AGE_BODY]
    assert {r["exchange"] for r in got} == {"rabbitMQ_sexPercentOfHour", "rabbitMQ_agePercentOfHour"}


def test_rounded_share_is_null_on_zero_total(spark, golden):
    rows = {(r["time_hour"], r["malePercent"]) for r in reports.rounded_share(spark, golden).collect()}
    assert (" 09", None) in rows and (" 08", 0.58) in rows


def test_job_reads_the_lagged_hour(spark, golden, tmp_path):
    out = jobs.gender_hourly_job(spark, golden, as_of="2024-01-15 17:20:00", lag_hours=8, outbox=str(tmp_path / "o"))
    assert [r["body"] for r in out.collect()] == [b for b in GENDER_BODIES if '" 08","peopleNum":40' in b]


def test_job_with_cap_sees_the_earliest_record(spark, golden, tmp_path):
    out = jobs.gender_hourly_job(
        spark, golden, as_of="2024-01-15 17:20:00", lag_hours=8, max_records=1, outbox=str(tmp_path / "o")
    ).collect()
    body = json.loads(out[0]["body"])
    assert (body["peopleNum"], body["malePercent"], body["femalePercent"]) == (4, 0.75, 0.25)


def test_job_without_records_emits_nothing(spark, golden, tmp_path):
    out = jobs.gender_hourly_job(spark, golden, as_of="2024-01-15 17:20:00", lag_hours=0, outbox=str(tmp_path / "o"))
    assert out.count() == 0


def test_age_job(spark, golden, tmp_path):
    out = jobs.age_hourly_job(spark, golden, as_of="2024-01-15 17:20:00", outbox=str(tmp_path / "o")).collect()
    assert [(r["exchange"], r["routing_key"], r["body"]) for r in out] == [
        ("rabbitMQ_agePercentOfHour", "agePercentOfHour", AGE_BODY)
    ]


def test_job_fails_on_malformed_payload_by_default(spark, tmp_path):
    folder = write_records(
        spark, str(tmp_path / "bad"), [(1, "2024-01-15 08:10:00", "gender", "male:3")]
    )
    with pytest.raises(Exception, match="malformed gender payload"):
        jobs.gender_hourly_job(spark, folder, as_of="2024-01-15 17:20:00", on_error="fail", outbox=str(tmp_path / "o"))
    ok = jobs.gender_hourly_job(spark, folder, as_of="2024-01-15 17:20:00", on_error="drop", outbox=str(tmp_path / "o2"))
    assert ok.count() == 0


def test_rerun_replaces_the_outbox_batch(spark, golden, tmp_path):
    box = str(tmp_path / "outbox")
    for _ in range(3):
        jobs.gender_hourly_job(spark, golden, as_of="2024-01-15 17:20:00", outbox=box)
    jobs.gender_hourly_job(spark, golden, as_of="2024-01-16 17:20:00", outbox=box)
    rows = spark.read.parquet(box).collect()
    assert sorted(r["batch_id"] for r in rows) == ["2024-01-15T08", "2024-01-16T08"]


class FilePublisher:
    """A broker stand-in that appends each message to a file of its own."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl")
        self.handle = open(self.path, "a", encoding="utf-8")

    def publish(self, exchange, routing_key, body):
        self.handle.write(json.dumps([exchange, routing_key, body.decode("utf-8")]) + "\n")

    def close(self):
        self.handle.close()


def test_publisher_receives_every_message(spark, golden, tmp_path):
    sent = tmp_path / "sent"
    sent.mkdir()
    folder = str(sent)
    messaging.publish_messages(
        spark, golden, outbox=str(tmp_path / "o"), publisher_factory=lambda: FilePublisher(folder)
    )
    got = []
    for path in glob.glob(f"{folder}/*.jsonl"):
        with open(path, encoding="utf-8") as f:
            got += [json.loads(line) for line in f]
    assert {b for _, k, b in got if k == "sexPercentOfHour"} == GENDER_BODIES
    assert len(got) == 5


def test_combined_decode_matches_per_report_decode_and_fails_when_asked(spark, golden, tmp_path):
    from ridership.operators import reports as rep
    from ridership.sources import read_records
    from ridership.specs import AGE, GENDER

    sums = rep.task_hourly_sums(read_records(spark, golden), (GENDER, AGE)).where("usable > 0")
    got = {(r["task"], r["hour"]): (r["peopleNum"], r["usable"]) for r in sums.collect()}
    assert got[("gender", 473696)] == (40, 2)
    assert got[("age", 473696)] == (40, 2)
    folder = write_records(
        spark, str(tmp_path / "bad"), [(1, "2024-01-15 08:10:00", "age", "x:1,y:2,z:3,(55+):1")]
    )
    bad = rep.task_hourly_sums(read_records(spark, folder), (GENDER, AGE), on_error="fail")
    with pytest.raises(Exception, match="malformed age payload"):
        bad.collect()
    assert rep.task_hourly_sums(read_records(spark, folder), (GENDER, AGE)).first()["usable"] == 0


def test_hourly_job_publishes_its_outbox_batch(spark, golden, tmp_path):
    sent = tmp_path / "sent"
    sent.mkdir()
    folder = str(sent)
    out = jobs.gender_hourly_job(
        spark, golden, as_of="2024-01-15 17:20:00", outbox=str(tmp_path / "o"),
        publisher_factory=lambda: FilePublisher(folder),
    ).collect()
    got = []
    for path in glob.glob(f"{folder}/*.jsonl"):
        with open(path, encoding="utf-8") as f:
            got += [json.loads(line) for line in f]
    assert [b for _, _, b in got] == [r["body"] for r in out]
