"""Made-up records for tests: (record_id, seen, task, payload, camera, stored), times as text in UTC."""

from __future__ import annotations

from ridership import schemas
from ridership.functions.timekeys import utc_timestamp


def records(spark, rows):
    made = [(i, seen and utc_timestamp(seen), task, result, camera, utc_timestamp(stored)) for i, seen, task, result, camera, stored in rows]
    return spark.createDataFrame(made, schemas.RECORDS)


def gender(i, seen, people, stored=None, camera="test-car01"):
    return (i, seen, "gender", f"male:{people},female:0", camera, stored or seen)
