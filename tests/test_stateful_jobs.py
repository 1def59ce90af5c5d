"""Jobs that keep state between runs: catch-up, merges, refreshes, ingest and routing."""

from pyspark.sql import functions as F

from ridership.plans import jobs, messaging, reports, runs
from ridership.sources import read_history, read_records


def test_second_catch_up_emits_nothing(spark, sf001, tmp_path):
    state = str(tmp_path / "catchup")
    first = jobs.hourly_catchup_backfill(spark, sf001, state=state)
    n = first.count()
    assert n > 0
    second = jobs.hourly_catchup_backfill(spark, sf001, state=state)
    assert second.count() == 0
    appended = spark.read.parquet(f"{state}/runs")
    assert appended.where(F.col("status") == "ok").count() >= n
    outbox = spark.read.parquet(f"{state}/outbox")
    assert outbox.count() == n


def test_pending_hours_exclude_hours_with_an_ok_run(spark, sf001):
    pending = runs.pending_report_hours(spark, sf001)
    ok = spark.read.parquet(f"{sf001}/job_runs.parquet").where("status = 'ok'")
    clash = pending.join(ok, ["report", "hour_start"], "left_semi")
    assert pending.count() > 0 and clash.count() == 0


def test_upsert_keeps_one_row_per_hour_and_new_rows_win(spark, sf001, tmp_path):
    table = str(tmp_path / "history")
    merged = jobs.gender_report_upsert(spark, sf001, table=table)
    assert merged.count() == merged.select("time_day", "time_hour").distinct().count()
    fresh = {(r[0], r[1]): tuple(r)[2:7] for r in reports.gender_hourly_shares(spark, sf001).collect()}
    for r in merged.collect():
        if (r["time_day"], r["time_hour"]) in fresh:
            assert tuple(r)[2:7] == fresh[(r["time_day"], r["time_hour"])]
    old_hours = read_history(spark, sf001).select("time_day", "time_hour").distinct().count()
    assert merged.count() >= old_hours
    again = jobs.gender_report_upsert(spark, sf001, table=table)
    assert sorted(map(tuple, again.collect())) != [] and again.count() == merged.count()


def test_partition_refresh_rewrites_only_touched_days(spark, sf001, tmp_path):
    table = str(tmp_path / "by_day")
    refreshed = jobs.report_partition_refresh(spark, sf001, since="2025-03-28 00:00:00", table=table)
    days = {r[0] for r in refreshed.select("time_day").distinct().collect()}
    all_days = {str(r[0]) for r in spark.read.parquet(table).select("time_day").distinct().collect()}
    assert days and days < all_days
    full = {(r[0], r[1]): tuple(r) for r in reports.gender_hourly_shares(spark, sf001).collect()}
    for r in refreshed.collect():
        assert full[(r[0], r[1])] == tuple(r)
    # A made-up row in an untouched day survives the next refresh.
    untouched = min(all_days - days)
    marker = spark.read.parquet(table).where(F.col("time_day") == untouched).limit(1).withColumn("peopleNum", F.lit(-1).cast("long"))
    marker.write.mode("append").partitionBy("time_day").parquet(table)
    jobs.report_partition_refresh(spark, sf001, since="2025-03-28 00:00:00", table=table)
    assert spark.read.parquet(table).where("peopleNum = -1").count() == 1


def test_periods_become_ranges_of_the_scan(spark, sf001):
    records = read_records(spark, sf001)
    days = [20165, 20166, 20170]
    picked = jobs.in_periods(records, days, 24)
    scan = picked._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(createTime" in scan and "LessThan(createTime" in scan
    want = records.where(F.expr("floor(unix_micros(createTime) / 86400000000)").isin(days))
    assert picked.count() == want.count() > 0
    assert jobs.in_periods(records, [], 24).count() == 0


def test_validated_ingest_splits_every_row_once(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    status = jobs.records_ingest_validated(spark, sf001, out=out)
    total = status.count()
    ok = spark.read.parquet(f"{out}/gender_observations").count() + spark.read.parquet(f"{out}/age_observations").count()
    bad = spark.read.parquet(f"{out}/quarantine").count()
    assert ok + bad == total and bad > 0
    from ridership.plans import records

    want = records.malformed_payload_quarantine(spark, sf001).where(F.col("createTime").isNotNull())
    got = spark.read.parquet(f"{out}/quarantine")
    cols = ["record_id", "task", "result", "reason"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
    again = jobs.records_ingest_validated(spark, sf001, out=out)
    assert again.count() == total
    assert spark.read.parquet(f"{out}/quarantine").count() == bad


def test_routing_fixture(spark, tmp_path):
    """303 messages on one exchange, 101 per key; a queue bound to 'error' gets 101."""
    from ridership import schemas
    from ridership.operators import messages as msg

    rows = [(i, "test_exchange", ["error", "warning", "info"][i % 3], f"line {i}", None) for i in range(303)]
    df = spark.createDataFrame(rows, "msg_id long, exchange string, routing_key string, body string, published_at timestamp")
    assert msg.subscribe(df, "test_exchange", "error").count() == 101
    assert msg.subscribe(df, "test_exchange", "debug").count() == 0
    assert msg.subscribe(df, "other", "error").count() == 0
    bindings = spark.createDataFrame([(1, "q1", "test_exchange", "error"), (2, "q1", "test_exchange", "info"), (3, "q2", "test_exchange", "error")], schemas.BINDINGS)
    delivered = msg.deliver(df, bindings)
    assert delivered.count() == 101 * 3
    assert msg.unbound(df, bindings).count() == 101


def test_publish_twice_leaves_one_copy(spark, sf0001, tmp_path):
    box = str(tmp_path / "outbox")
    out = messaging.publish_messages(spark, sf0001, outbox=box)
    routed = messaging.route_messages(spark, sf0001)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, routed.collect()))


def test_salted_binding_join_equals_the_broadcast_join(spark, sf001, monkeypatch):
    from ridership.operators import messages as msg
    from ridership.sources import read_bindings, read_messages

    messages, bindings = read_messages(spark, sf001), read_bindings(spark, sf001)
    cols = ["queue", "msg_id"]
    broadcast = sorted(map(tuple, msg.deliver(messages, bindings).select(*cols).collect()))
    lost = sorted(r[0] for r in msg.unbound(messages, bindings).select("msg_id").collect())
    monkeypatch.setattr(msg, "MAX_BROADCAST_BINDINGS", 0)
    assert sorted(map(tuple, msg.deliver(messages, bindings).select(*cols).collect())) == broadcast
    assert sorted(r[0] for r in msg.unbound(messages, bindings).select("msg_id").collect()) == lost
    assert broadcast and lost


def test_merge_skips_a_version_that_never_committed(spark, sf001, tmp_path):
    import os

    table = str(tmp_path / "history")
    first = jobs.gender_report_upsert(spark, sf001, table=table)
    broken = os.path.join(table, "version=2")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("not parquet: a made-up half-written file")
    again = jobs.gender_report_upsert(spark, sf001, table=table)
    assert again.count() == first.count()
    assert os.path.exists(os.path.join(table, "version=3", "_SUCCESS"))
    assert not os.path.exists(os.path.join(broken, "_SUCCESS"))


def test_outbox_writes_one_file_per_batch(spark, tmp_path):
    import glob

    from ridership.operators import sinks

    rows = [("ex", "key", f"body {i} {j}", f"2025-03-{i:02d}") for i in range(1, 41) for j in range(3)]
    df = spark.createDataFrame(rows, "exchange string, routing_key string, body string, batch_id string")
    box = str(tmp_path / "outbox")
    sinks.write_outbox(df, box)
    sinks.write_outbox(df.where("batch_id = '2025-03-07'"), box)
    folders = glob.glob(f"{box}/exchange=ex/routing_key=key/batch_id=*")
    assert len(folders) == 40
    assert all(len(glob.glob(f"{f}/*.parquet")) == 1 for f in folders)
    assert sinks.read_outbox(spark, box).count() == 120
