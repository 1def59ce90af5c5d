"""De-duplication: the report over the slim latest-version pick equals the report over the
full latest-version rows, however the versions tie."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ridership import schemas
from ridership.operators import decode as dec
from ridership.operators import reports as rep
from ridership.plans.quality import latest_for_report, latest_versions
from ridership.specs import GENDER

T0 = dt.datetime(2025, 3, 10, 8, tzinfo=dt.timezone.utc)

ROW = st.tuples(
    st.integers(1, 4),
    st.sampled_from([T0, T0 + dt.timedelta(minutes=70), None]),
    st.sampled_from(["gender", "age", "face", "Gender", None]),
    st.sampled_from(["male:1,female:2", "male:5,female:0", "male:3", None, "feat:ab"]),
    st.sampled_from(["cam-a", "cam-b", None]),
    st.sampled_from([T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)]),
)


def _report(df):
    return sorted(tuple(r) for r in rep.report(dec.usable(df, GENDER, on_error="drop"), GENDER).collect())


@settings(max_examples=10, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_slim_pick_gives_the_same_report(spark, rows):
    df = spark.createDataFrame(rows, schemas.RECORDS)
    assert _report(latest_for_report(df, GENDER)) == _report(latest_versions(df))
