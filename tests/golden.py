"""Small hand-made record tables written as Parquet, for exact expected results.

The rows are made up for the tests: payload labels and camera names are invented to fit
the token positions and prefix widths the decoder reads.
"""

from __future__ import annotations

import datetime as dt

from ridership import schemas

UTC = dt.timezone.utc


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


AGE_A = "x:91,y:92,z:93,(55+):7,(0-6):1,(6-12):2,(12-18):3,(18-25):4,(25-40):5,(40-55):6"
AGE_B = "x:91,y:92,z:93,(55+):0,(0-6):0,(6-12):0,(12-18):0,(18-25):0,(25-40):12,(40-55):0"

# record_id, createTime, task, result: range edges, a zero total, a rounding tie, band
# order, a case variant of the task and a missing time.
GOLDEN = [
    (1, "2024-01-15 07:59:59.999", "gender", "male:9,female:9"),
    (2, "2024-01-15 08:00:00.000", "gender", "male:3,female:1"),
    (3, "2024-01-15 08:59:59.999", "gender", "male:20,female:16"),
    (4, "2024-01-15 09:00:00.000", "gender", "male:0,female:0"),
    (5, "2024-01-16 08:10:00.000", "gender", "male:1,female:2,extra:7"),
    (6, "2024-01-15 08:15:00.000", "age", AGE_A),
    (7, "2024-01-15 08:45:00.000", "age", AGE_B),
    (8, "2024-01-15 08:20:00.000", "Gender", "male:50,female:50"),
    (9, None, "gender", "male:50,female:50"),
]

GENDER_BODIES = {
    '{"time_day":"2024-01-15","time_hour":" 07","peopleNum":18,"maleNum":9,"femaleNum":9,"malePercent":0.5,"femalePercent":0.5}',
    '{"time_day":"2024-01-15","time_hour":" 08","peopleNum":40,"maleNum":23,"femaleNum":17,"malePercent":0.58,"femalePercent":0.43}',
    '{"time_day":"2024-01-15","time_hour":" 09","peopleNum":0,"maleNum":0,"femaleNum":0,"malePercent":0.0,"femalePercent":0.0}',
    '{"time_day":"2024-01-16","time_hour":" 08","peopleNum":3,"maleNum":1,"femaleNum":2,"malePercent":0.33,"femalePercent":0.67}',
}

AGE_BODY = (
    '{"time_day":"2024-01-15","time_hour":" 08","peopleNum":40,"zeroAndSixPercent":0.03,'
    '"sixAndTwelvePercent":0.05,"twelveAndEighteenPercent":0.08,"eighteenAndTwentyFivePercent":0.1,'
    '"twentyFiveAndFortyPercent":0.43,"fortyAndFiftyFivePercent":0.15,"fiftyFivePercent":0.18}'
)


def record_rows(rows, camera: str = "test-car01"):
    """Rows in the stored record layout; storeTime is one second after createTime."""
    out = []
    for rid, created, task, result in rows:
        c = ts(created)
        stored = (c + dt.timedelta(seconds=1)) if c else ts("2024-01-15 12:00:00")
        out.append((rid, c, task, result, camera, stored))
    return out


def write_records(spark, folder: str, rows) -> str:
    """Write ``rows`` as ``<folder>/recognize_result.parquet``; returns the folder."""
    df = spark.createDataFrame(record_rows(rows), schemas.RECORDS)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/recognize_result.parquet")
    return folder
