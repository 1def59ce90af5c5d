"""Sketch-based and model-based jobs against brute-force answers over the same tables."""

import math

import duckdb
import pytest

from tests.conftest import data_root
from ridership.operators import filters
from ridership.plans import analysis, cameras, jobs, reports
from ridership.sources import read_records


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(
        f"CREATE VIEW recognize_result AS SELECT * FROM read_parquet('{data_dir}/recognize_result.parquet')"
    )
    return con.sql(sql).fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return f"{data_root()}/{request.param}"


def test_distinct_cameras_within_five_percent(spark, tables):
    exact = dict(
        _duck(
            tables,
            "SELECT CAST(createTime AT TIME ZONE 'UTC' AS DATE), count(DISTINCT cameraId) "
            "FROM recognize_result WHERE createTime IS NOT NULL AND cameraId IS NOT NULL GROUP BY 1",
        )
    )
    got = {r["day"]: r["cameras_est"] for r in cameras.approx_distinct_cameras_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, tables):
    exact = dict(
        _duck(
            tables,
            "SELECT cameraId, count(*) / sum(count(*)) OVER () FROM recognize_result "
            "WHERE cameraId IS NOT NULL GROUP BY 1",
        )
    )
    got = {r["cameraId"]: r["share_est"] for r in cameras.approx_top_cameras(spark, tables).collect()}
    for cam, share in exact.items():
        if share >= 0.02:
            assert cam in got
    for cam, est in got.items():
        assert exact[cam] >= 0.015
        assert abs(est - exact[cam]) <= 0.005


def test_quantiles_rank_within_one_percent(spark, tables):
    rows = _duck(
        tables,
        """
        WITH t AS (SELECT string_split(result, ',') AS t, createTime FROM recognize_result
                   WHERE task = 'gender' AND createTime IS NOT NULL),
        d AS (SELECT createTime,
                     CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END AS m,
                     CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END AS f
              FROM t)
        SELECT strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d'), ' ' || strftime(createTime AT TIME ZONE 'UTC', '%H'),
               list(m + f ORDER BY m + f)
        FROM d WHERE m IS NOT NULL AND f IS NOT NULL GROUP BY 1, 2
        """,
    )
    exact = {(d, h): v for d, h, v in rows}
    got = {(r["time_day"], r["time_hour"]): r for r in cameras.approx_people_quantiles_hourly(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        r = got[key]
        n = len(values)
        assert r["records"] == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_sampled_shares_track_the_full_report(spark, sf001):
    full = {r["time_day"]: r for r in reports.daily_gender_shares(spark, sf001).collect()}
    est = jobs.sampled_gender_shares(spark, sf001, fraction=0.5, seed=3).collect()
    assert est
    for r in est:
        assert r["time_day"] in full
        if full[r["time_day"]]["peopleNum"] > 2000:
            assert abs(r["malePercent"] - full[r["time_day"]]["malePercent"]) < 0.05
            assert abs(r["peopleNum_est"] / full[r["time_day"]]["peopleNum"] - 1) < 0.25
    full_run = jobs.sampled_gender_shares(spark, sf001, fraction=1.0).collect()
    assert {(r["time_day"], r["malePercent"]) for r in full_run} == {
        (d, r["malePercent"]) for d, r in full.items()
    }


def test_forecast_beats_a_flat_mean_on_a_held_out_day(spark, sf001):
    """Train on days up to 2025-03-26, forecast 2025-03-27 and score against its totals."""
    actual = {
        r["time_hour"]: r["peopleNum"]
        for r in reports.gender_hourly_shares(spark, sf001).where("time_day = '2025-03-27'").collect()
    }
    fc = analysis.passenger_count_forecast(spark, sf001, until="2025-03-26").collect()
    assert len(fc) == 24 and all(r["time_day"] == "2025-03-27" for r in fc)
    pred = {r["time_hour"]: r["forecast_people"] for r in fc}
    flat = sum(pred.values()) / 24
    err = sum(abs(pred[h] - actual.get(h, 0)) for h in pred)
    flat_err = sum(abs(flat - actual.get(h, 0)) for h in pred)
    assert err < flat_err
    assert all(r["low"] <= r["forecast_people"] <= r["high"] for r in fc)
    # Days of cameras whose clocks were reset don't count.
    assert all(r["days_used"] == 24 for r in fc)


def test_traffic_anomalies_are_far_from_the_norm(spark, sf001):
    rows = cameras.camera_traffic_anomalies(spark, sf001).collect()
    for r in rows:
        assert abs(r["score"]) > 4.0
        assert (r["kind"] == "surge") == (r["records"] > r["expected"])


def test_traffic_anomalies_equal_a_brute_force_scoring(spark, sf001):
    """Recompute camera hours, silent ones included, quartiles and robust scores in Python."""
    records = read_records(spark, sf001).where(~filters.wrong_clock())
    counts = {(r[0], r[1]): r[2] for r in cameras.camera_hourly_counts(records).collect()}
    newest = max(h for _, h in counts)
    for camera in {c for c, _ in counts}:
        for hour in range(min(h for c, h in counts if c == camera), newest):
            counts.setdefault((camera, hour), 0)
    slots, usual = {}, {}
    for (camera, hour), n in counts.items():
        slots.setdefault((camera, hour % 24), []).append(n)
        usual.setdefault(hour % 24, []).append(n)

    def norm(values):
        ordered = sorted(values)
        q1, median, q3 = (ordered[max(math.ceil(p * len(ordered)), 1) - 1] for p in (0.25, 0.5, 0.75))
        return median, max((q3 - q1) / 1.349, 1.0)

    pooled = {hod: norm(values) for hod, values in usual.items()}
    own = {slot: norm(values) if len(values) >= 7 else pooled[slot[1]] for slot, values in slots.items()}
    flagged = set()
    for (camera, hour), n in counts.items():
        median, scale = own[camera, hour % 24]
        if abs((n - median) / scale) > 4.0:
            flagged.add((camera, hour))
    got = {
        (r["cameraId"], r["hour"])
        for r in cameras.camera_traffic_anomalies(spark, sf001)
        .selectExpr(
            "cameraId",
            "CAST(unix_timestamp(to_timestamp(time_day || trim(time_hour), 'yyyy-MM-ddHH')) / 3600 AS BIGINT) AS hour",
        )
        .collect()
    }
    assert got == flagged and got


def test_a_camera_that_goes_silent_is_flagged(spark, tmp_path):
    """Made-up sightings: two cameras see ten people an hour, one of them dies for the last six hours."""
    hours = spark.range(240).selectExpr("id as hour").crossJoin(spark.range(10).selectExpr("id as n"))
    rows = hours.crossJoin(spark.createDataFrame([("alive", 240), ("dead", 234)], "cameraId string, until int")).where("hour < until")
    seen = "timestamp_seconds(1741564800 + hour * 3600 + n * 60)"
    rows.selectExpr(
        "hour * 10 + n as record_id", f"{seen} as createTime", "'gender' as task", "'' as result", "cameraId", f"{seen} as storeTime"
    ).write.parquet(f"{tmp_path}/recognize_result.parquet")
    found = cameras.camera_traffic_anomalies(spark, str(tmp_path)).collect()
    assert {(r["cameraId"], r["kind"], r["records"]) for r in found} == {("dead", "drop", 0)}
    assert len(found) == 5  # the newest hour may still be going on
