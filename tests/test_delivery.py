"""Lost reports, silent cameras and lifts in use, on made-up rows."""

from ridership import schemas
from ridership.functions.timekeys import utc_timestamp
from ridership.operators.occupancy import most_at_once
from ridership.plans.cameras import camera_health_daily
from ridership.plans.delivery import report_delivery_audit
from ridership.specs import GENDER
from tests.made_up import gender, records


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_the_first_stage_without_a_report_is_named(spark, tmp_path):
    folder = str(tmp_path)
    at = [utc_timestamp(f"2025-03-10 {h:02}:00:00") for h in range(8)]
    records(spark, [gender(i, f"2025-03-10 0{i}:30:00", 3) for i in (1, 2, 3)]).write.parquet(f"{folder}/recognize_result.parquet")
    runs = [(1, "gender", at[0], at[1], at[1], "ok", 0), (2, "gender", at[1], at[2], None, "failed", 0)]
    runs += [(i, "gender", at[h], at[4], at[4], "ok", 1) for i, h in ((3, 2), (4, 3), (5, 3))]
    _write(spark, folder, "job_runs", runs)
    body = '{"time_day":"2025-03-10","time_hour":" 03"}'
    sent = [(i, GENDER.exchange, GENDER.routing_key, text, at[5]) for i, text in enumerate([body, body, body[:-1], None])]
    _write(spark, folder, "mq_messages", sent)
    _write(spark, folder, "queue_bindings", [(i, q, GENDER.exchange, GENDER.routing_key) for i, q in enumerate("aab")])
    found = report_delivery_audit(spark, folder, "2025-03-10 00:00:00", "2025-03-10 12:30:00").orderBy("hour_start").collect()
    got = [tuple(r)[2:] for r in found if r["report"] == "gender"]
    assert got == [(0, 1, 0, 0, "records"), (1, 0, 0, 0, "run"), (1, 1, 0, 0, "message"), (1, 2, 2, 2, None)]
    assert {r["lost_at"] for r in found if r["report"] == "age"} == {"records"}


def test_silent_days_go_on_while_a_camera_is_taken_down(spark, tmp_path):
    folder = str(tmp_path)
    rows = [gender(1, "2025-03-02 08:00:00", 3), gender(2, "2025-03-04 08:00:00", 3, "2025-03-05 01:00:00"), gender(3, None, 1, "2025-03-05 02:00:00")]
    rows += [rows[1], (4, "2025-03-05 09:00:00", "age", "none", "test-car01", "2025-03-05 09:00:01")]
    records(spark, rows).write.parquet(f"{folder}/recognize_result.parquet")
    day = {d: utc_timestamp(f"2025-03-{d:02} 00:00:00") for d in range(1, 12)}
    installs = [(1, "test-car01", "north", "lift-1", day[1], day[7]), (2, "test-car01", "south", "lift-1", day[9], None), (3, "unseen", "north", "lift-2", day[1], None)]
    _write(spark, folder, "camera_installs", installs)
    found = camera_health_daily(spark, folder, end="2025-03-11 00:00:00").orderBy("day").collect()
    got = [(r["day"].day, r["site"], *tuple(r)[4:]) for r in found]
    idle = [(3, "north", 1), (4, "north", 2), (6, "north", 1), (9, "south", 2), (10, "south", 3)]
    assert got == sorted([(d, site, 0, 0, 0, 0, n) for d, site, n in idle] + [(5, "north", 3, 1, 1, 1, 0)])


def test_a_lift_counts_once_at_any_moment(spark):
    seen = [
        ("north", "lift-1", "10 08:00:00", "10 08:10:00"),
        ("north", "lift-1", "10 08:05:00", "10 08:06:00"),  # another camera of that lift
        ("north", "lift-2", "10 08:10:00", "10 08:20:00"),  # begins in the moment the first one ends
        ("north", "lift-3", "10 08:20:01", "10 08:21:00"),
        ("north", "lift-3", "10 23:59:00", "12 00:00:00"),
        ("south", "lift-1", "10 08:00:00", "10 08:00:00"),
    ]
    rows = [(s, e, utc_timestamp(f"2025-03-{a}"), utc_timestamp(f"2025-03-{b}")) for s, e, a, b in seen]
    uses = spark.createDataFrame(rows, "site string, lift string, since timestamp, until timestamp")
    found = most_at_once(uses, "site", "lift", "since", "until").orderBy("site", "day").collect()
    got = [(r["site"], r["day"].day, r["used"], r["peak"], f"{r['peak_at']:%d %H:%M:%S}") for r in found]
    assert got == [
        ("north", 10, 3, 2, "10 08:10:00"),
        ("north", 11, 1, 1, "11 00:00:00"),
        ("north", 12, 1, 1, "12 00:00:00"),
        ("south", 10, 1, 1, "10 08:00:00"),
    ]
