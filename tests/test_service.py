"""The hourly service closes hours by time of storage, once, however its input is cut."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ridership.operators.sinks import read_outbox
from ridership.sources import read_records
from ridership.streaming.service import hourly_reports_service
from tests.made_up import gender, records

AGE = "a:0,b:0,c:0,(55+):1,(0-6):0,(6-12):0,(12-18):0,(18-25):0,(25-40):0,(40-55):0"  # made-up counts


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_restarts_lose_and_repeat_no_hour(spark, sf001, tmp_path):
    """Three appends in the order of storage, a stop after each, equal one pass."""
    folder, root = str(tmp_path / "tables"), str(tmp_path / "run")
    stored = read_records(spark, sf001)
    cuts = [dt.datetime(2025, 3, d, 5, 30, tzinfo=dt.timezone.utc) for d in (1, 12, 20)] + [dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)]
    seen = []
    for low, high in zip(cuts, cuts[1:]):
        part = stored.where((F.col("storeTime") >= F.lit(low)) & (F.col("storeTime") < F.lit(high)))
        part.write.mode("append").parquet(f"{folder}/recognize_result.parquet")
        seen.append(_rows(hourly_reports_service(spark, folder, root=root)))
    assert set(seen[0]) < set(seen[1]) < set(seen[2])
    assert seen[2] == _rows(hourly_reports_service(spark, sf001))
    assert read_outbox(spark, f"{root}/outbox").count() == len(seen[2]) == len({r[:2] for r in seen[2]})


def test_only_a_stored_record_of_the_same_report_closes_an_hour(spark, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "run")

    def run(*rows):
        records(spark, rows).write.mode("append").parquet(f"{folder}/recognize_result.parquet")
        return {(r["report"], json.loads(r["body"])["time_hour"]): json.loads(r["body"])["peopleNum"] for r in hourly_reports_service(spark, folder, root=root).collect()}

    ahead = gender(2, "2026-03-10 08:00:00", 9, "2025-03-10 08:10:00")  # a clock a year ahead
    assert run(gender(1, "2025-03-10 08:00:00", 3), ahead) == {}
    other = (3, "2025-03-10 17:30:00", "age", AGE, "test-car01", "2025-03-10 17:30:00")
    assert run(gender(4, "2025-03-10 08:59:59", 2, "2025-03-10 16:59:59"), other) == {}
    late_and_malformed = (5, "2025-03-10 08:30:00", "gender", "male:x", "test-car01", "2025-03-10 17:00:00")
    assert run(late_and_malformed) == {("gender", " 08"): 5}
    out_of_order = gender(6, "2025-03-10 08:10:00", 50, "2025-03-10 09:00:00")
    assert run(out_of_order, gender(7, "2025-03-11 08:00:00", 1)) == {("gender", " 08"): 5}


def test_service_runs_until_it_is_stopped(spark, sf0001, tmp_path):
    root = str(tmp_path / "run")
    query = hourly_reports_service(spark, sf0001, root=root, trigger="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert _rows(hourly_reports_service(spark, sf0001, root=root)) == _rows(hourly_reports_service(spark, sf0001))
