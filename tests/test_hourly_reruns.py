"""Reruns of the hourly jobs over one shared outbox, and forecasts despite wrong clocks."""

from pyspark.sql import functions as F

from ridership.operators import sinks
from ridership.plans import analysis, jobs
from ridership.sources import read_records
from ridership.specs import GENDER

AS_OF = "2025-03-20 19:20:00"


def test_an_empty_rerun_empties_only_its_own_batch(spark, sf001, tmp_dir):
    outbox = f"{tmp_dir}/outbox"
    assert jobs.gender_hourly_job(spark, sf001, AS_OF, outbox=outbox).count() == 1
    assert jobs.age_hourly_job(spark, sf001, AS_OF, outbox=outbox).count() == 1
    nothing = read_records(spark, sf001).where("false")
    assert jobs.hourly_job(spark, nothing, GENDER, AS_OF, outbox=outbox).count() == 0
    left = [r["exchange"] for r in sinks.read_outbox(spark, outbox).collect()]
    assert len(left) == 1 and left[0] != GENDER.exchange


def test_a_camera_a_year_ahead_does_not_move_the_forecast(spark, sf001, tmp_dir):
    table = spark.read.parquet(f"{sf001}/recognize_result.parquet")
    hours = spark.range(24).select(F.col("id").alias("ahead"))
    one = table.where("task = 'gender' and result is not null and createTime <= storeTime").orderBy("record_id").limit(1)
    wrong = one.join(hours, F.lit(True)).withColumn("createTime", F.expr("timestamp'2026-04-02 00:00:00' + make_interval(0, 0, 0, 0, int(ahead))"))
    table.unionByName(wrong.drop("ahead").withColumn("createTime", F.col("createTime").cast(dict(table.dtypes)["createTime"]))).write.parquet(
        f"{tmp_dir}/recognize_result.parquet"
    )
    before = analysis.passenger_count_forecast(spark, sf001).orderBy("time_hour").collect()
    assert analysis.passenger_count_forecast(spark, tmp_dir).orderBy("time_hour").collect() == before
