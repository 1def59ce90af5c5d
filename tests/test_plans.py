"""Physical plans: filters reach the scan, only read columns are read, one shuffle per
report, and no Python in the report path."""

import pytest

from ridership.plans import jobs, messaging, quality, reports


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_pushes_task_filter_and_prunes_columns(spark, sf001):
    plan = _plan(reports.gender_hourly_shares(spark, sf001))
    assert "EqualTo(task,gender)" in plan
    assert "IsNotNull(createTime)" in plan
    read = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "createTime" in read and "result" in read
    assert "cameraId" not in read and "storeTime" not in read and "record_id" not in read


def test_report_has_one_shuffle_and_partial_aggregate(spark, sf001):
    plan = _plan(reports.gender_hourly_shares(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("HashAggregate") == 2


def test_hourly_job_pushes_the_hour_to_the_scan(spark, sf001):
    from ridership.plans.jobs import hourly_messages
    from ridership.sources import read_records
    from ridership.specs import GENDER

    msgs = hourly_messages(read_records(spark, sf001), GENDER, "2025-03-20 19:20:00", on_error="drop")
    plan = _plan(msgs)
    assert "GreaterThanOrEqual(createTime,2025-03-20 10:00:00.0)" in plan
    assert "LessThan(createTime,2025-03-20 11:00:00.0)" in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.gender_hourly_shares,
        reports.age_hourly_shares,
        reports.camera_hourly_gender_shares,
        messaging.route_messages,
        quality.dedup_gender_hourly_shares,
        jobs.union_sources_gender_report,
    ],
)
def test_no_python_in_report_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from ridership.operators import decode as dec
    from ridership.operators import reports as rep
    from ridership.sources import read_records
    from ridership.specs import GENDER

    records = read_records(spark, sf001)
    base = sorted(tuple(r) for r in rep.report(dec.usable(records, GENDER, on_error="drop"), GENDER).collect())
    for n in (1, 3, 17):
        shuffled = records.repartition(n)
        got = sorted(tuple(r) for r in rep.report(dec.usable(shuffled, GENDER, on_error="drop"), GENDER).collect())
        assert got == base


def test_adjacent_ranges_neither_lose_nor_repeat(spark, sf001):
    from ridership.operators import filters
    from ridership.sources import read_records

    records = read_records(spark, sf001)
    whole = filters.time_range(records, "2025-03-10 00:00:00", "2025-03-10 03:00:00").count()
    parts = sum(
        filters.time_range(records, f"2025-03-10 0{h}:00:00", f"2025-03-10 0{h + 1}:00:00").count()
        for h in range(3)
    )
    assert whole == parts > 0


def test_both_reports_come_from_one_scan(spark, sf001):
    from ridership.plans.messaging import routed_reports
    from ridership.sources import read_records

    plan = _plan(routed_reports(read_records(spark, sf001)))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_counts_add_up_to_people(spark, sf001):
    from pyspark.sql import functions as F

    from ridership.plans import records
    from ridership.specs import AGE, GENDER

    for job, spec in ((records.gender_observations, GENDER), (records.age_observations, AGE)):
        obs = job(spark, sf001)
        total = sum((F.col(n) for n in spec.field_names[1:]), F.col(spec.field_names[0]))
        assert obs.count() > 0
        assert obs.where(total != F.col("peopleNum")).count() == 0
        assert obs.columns == spec.observation_columns
