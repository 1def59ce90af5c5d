"""Streams: closed windows equal the batch report, restarts add nothing twice."""

import datetime as dt

from pyspark.sql import functions as F

from ridership import schemas
from ridership.plans import reports
from ridership.sources import read_records, read_table
from ridership.specs import GENDER
from ridership.streaming import jobs as streams


def _report_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_from_checkpoint_adds_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path / "stream")
    first = _report_rows(streams.gender_hourly_stream(spark, sf0001, root=root))
    again = _report_rows(streams.gender_hourly_stream(spark, sf0001, root=root))
    assert first and first == again
    outbox = spark.read.parquet(f"{root}/outbox")
    assert outbox.count() == len(first) == outbox.select("batch_id").distinct().count()


def test_incremental_input_equals_batch_over_closed_hours(spark, sf001, tmp_path):
    """Feed the records in two files, draining after each; compare with the batch report."""
    source = str(tmp_path / "source")
    records = read_records(spark, sf001)
    cut = dt.datetime(2025, 3, 18, tzinfo=dt.timezone.utc)
    early = F.col("storeTime") < F.lit(cut)
    records.where(early).write.parquet(f"{source}/part=1")
    root = str(tmp_path / "run")

    def drain():
        stream = read_table(spark, source, schemas.RECORDS, streaming=True, recursiveFileLookup="true")
        return streams.hourly_report_stream(spark, stream, GENDER, root)

    drain()
    records.where(~early).write.parquet(f"{source}/part=2")
    got = drain()

    batch = reports.gender_hourly_shares(spark, sf001)
    rows = records.where(F.col("task") == "gender").where(F.col("createTime").isNotNull())
    # Only the first drain's data can close early hours: a late record of an hour already
    # emitted is dropped by the watermark, as the hourly job would have missed it too.
    got_rows = {(r[0], r[1]): tuple(r) for r in got.collect()}
    batch_rows = {(r[0], r[1]): tuple(r) for r in batch.collect()}
    assert got_rows and set(got_rows) <= set(batch_rows)
    later = [k for k in got_rows if k[0] >= "2025-03-19"]
    assert later and all(got_rows[k] == batch_rows[k] for k in later)
    assert len(got_rows) == len(set(got_rows))
    assert rows.count() > 0


def test_silence_alerts_equal_the_gaps_between_sorted_sightings(spark, sf001):
    """Every silence that ended, and every one still going on when the watermark passes it."""
    hours6 = dt.timedelta(hours=6)
    rows = read_records(spark, sf001).where("cameraId is not null and createTime is not null")
    seen = {}
    for camera, at in rows.select("cameraId", F.least("createTime", "storeTime")).collect():
        seen.setdefault(camera, []).append(at)
    newest = max(max(times) for times in seen.values())
    want = []
    for camera, times in seen.items():
        times.sort()
        ends = [a for a, b in zip(times, times[1:]) if b - a > hours6] + times[-1:]
        want += [(camera, a, a + hours6) for a in ends if a + hours6 <= newest - dt.timedelta(hours=1)]
    alerts = streams.stream_camera_silence_alerts(spark, sf001)
    assert sorted(map(tuple, alerts.collect())) == sorted(want) and want


def test_dedupe_across_batches_and_restarts(spark, sf001, tmp_path):
    """Copies split over two appends and two runs still pass each id once, earliest store."""
    folder = str(tmp_path / "tables")
    table = f"{folder}/recognize_result.parquet"
    records = read_records(spark, sf001)
    cut = dt.datetime(2025, 3, 18, tzinfo=dt.timezone.utc)
    records.where(F.col("storeTime") < F.lit(cut)).write.parquet(table)
    root = str(tmp_path / "run")
    streams.stream_dedupe_records(spark, folder, root=root)
    records.where(F.col("storeTime") >= F.lit(cut)).write.mode("append").parquet(table)
    got = streams.stream_dedupe_records(spark, folder, root=root)
    want = records.groupBy("record_id").agg(F.min("storeTime").alias("first_store"))
    assert spark.read.parquet(f"{root}/state").select("record_id").distinct().count() == want.count()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_stream_hands_messages_to_a_publisher(spark, sf0001, tmp_path):
    import glob
    import json

    from tests.test_golden import FilePublisher

    sent = tmp_path / "sent"
    sent.mkdir()
    folder = str(sent)
    report = streams.gender_hourly_stream(
        spark, sf0001, root=str(tmp_path / "run"), publisher_factory=lambda: FilePublisher(folder)
    )
    got = []
    for path in glob.glob(f"{folder}/*.jsonl"):
        with open(path, encoding="utf-8") as f:
            got += [json.loads(line) for line in f]
    assert len(got) == report.count() > 0
    assert {(e, k) for e, k, _ in got} == {("rabbitMQ_sexPercentOfHour", "sexPercentOfHour")}


def test_silence_alerts_do_not_depend_on_batching(spark, sf001, tmp_path):
    """Fed in two appends in the order of storage, with a restart between, the alerts after
    the split equal those of one pass, though some cameras' clocks run a year ahead."""
    folder = str(tmp_path / "tables")
    table = f"{folder}/recognize_result.parquet"
    records = read_records(spark, sf001)
    cut = dt.datetime(2025, 3, 18, tzinfo=dt.timezone.utc)
    records.where(F.col("storeTime") < F.lit(cut)).write.parquet(table)
    root = str(tmp_path / "run")
    streams.stream_camera_silence_alerts(spark, folder, root=root)
    records.where(F.col("storeTime") >= F.lit(cut)).write.mode("append").parquet(table)
    split = streams.stream_camera_silence_alerts(spark, folder, root=root)
    whole = streams.stream_camera_silence_alerts(spark, sf001, root=str(tmp_path / "one"))
    after = F.col("last_seen") > F.lit(cut + dt.timedelta(days=1))
    assert sorted(map(tuple, split.where(after).collect())) == sorted(map(tuple, whole.where(after).collect()))
    assert split.count() == split.distinct().count() and split.where(after).count() > 0


def test_hourly_stream_keeps_running_until_stopped(spark, sf0001, tmp_path):
    root = str(tmp_path / "running")
    query = streams.gender_hourly_stream(spark, sf0001, root=root, trigger="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    resumed = streams.gender_hourly_stream(spark, sf0001, root=root)
    assert _report_rows(resumed) == _report_rows(streams.gender_hourly_stream(spark, sf0001, root=str(tmp_path / "once")))


def test_sliding_share_restart_adds_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path / "slide")
    first = _report_rows(streams.stream_sliding_day_share(spark, sf0001, root=root))
    again = _report_rows(streams.stream_sliding_day_share(spark, sf0001, root=root))
    assert first and first == again
    assert len({r[0] for r in first}) == len(first)


def test_generic_stream_equals_the_report_streams(spark, sf0001, tmp_path):
    for report, job in (("gender", streams.gender_hourly_stream), ("age", streams.age_hourly_stream)):
        generic = streams.stream_hourly_shares(spark, sf0001, report=report, root=str(tmp_path / f"g-{report}"))
        named = job(spark, sf0001, root=str(tmp_path / f"n-{report}"))
        assert _report_rows(generic) == _report_rows(named) and generic.columns == named.columns
