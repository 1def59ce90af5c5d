"""Positional payload decoding on hand-written payloads, including malformed ones."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridership.functions.payload import payload_reason, positional_count
from ridership.operators import decode as dec
from ridership.specs import AGE, GENDER

LONG_MAX = 2**63 - 1

GENDER_CASES = [
    ("male:1,female:2", (1, 2)),
    ("AAAAA3,BBBBBBB4", (3, 4)),
    ("MALE:3,FEMALE:1", (3, 1)),
    ("male:+3,female:-1", (3, -1)),
    ("male:007,female:1,", (7, 1)),
    ("male:1,female:2,extra:7", (1, 2)),
    ("male:3", None),
    ("male:,female:1", None),
    ("m:1,female:1", None),
    ("male: 3,female:1", None),
    ("male:3 ,female:1", None),
    ("male:3.0,female:1", None),
    ("female:1,male:3", None),
    ("male:9223372036854775808,female:1", None),
    ("male:9223372036854775807,female:0", (LONG_MAX, 0)),
    ('{"male":1,"female":2}', None),
    (None, None),
]

AGE_OK = "x:91,y:92,z:93,(55+):7,(0-6):1,(6-12):2,(12-18):3,(18-25):4,(25-40):5,(40-55):6"


def _decode(spark, spec, payloads):
    rows = [(i, spec.task, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "record_id long, task string, result string")
    out = dec.decode(df, spec).orderBy("record_id").collect()
    return [tuple(r[n] for n in spec.field_names) if r["valid"] else None for r in out]


def test_gender_cases(spark):
    got = _decode(spark, GENDER, [p for p, _ in GENDER_CASES])
    assert got == [want for _, want in GENDER_CASES]


def test_malformed_rows_have_null_counts(spark):
    df = spark.createDataFrame([(1, "gender", "male:3")], "record_id long, task string, result string")
    row = dec.decode(df, GENDER).first()
    assert row["valid"] is False and row["maleNum"] is None and row["femaleNum"] is None


def test_age_band_order(spark):
    got = _decode(spark, AGE, [AGE_OK, "x:91,y:92,z:93,(55+):7,(0-6):1"])
    # Fields in output order: 0-6, 6-12, 12-18, 18-25, 25-40, 40-55, then 55+ (token 4).
    assert got == [(1, 2, 3, 4, 5, 6, 7), None]


def test_reasons(spark):
    payloads = [None, "male:3", "male:,female:1", "male:3.0,female:1", "male:99999999999999999999,female:1", "male:1,female:2"]
    df = spark.createDataFrame([(p,) for p in payloads], "result string")
    got = [r[0] for r in df.select(payload_reason("result", GENDER)).collect()]
    assert got == ["null", "missing_token", "empty_number", "not_integer", "overflow", None]


def _python_count(payload, token, width):
    """Plain-Python statement of the positional rule, for comparison."""
    if payload is None:
        return None
    parts = payload.split(",")
    if token > len(parts):
        return None
    rest = parts[token - 1][width:]
    body = rest[1:] if rest[:1] in ("+", "-") else rest
    if not body or not all(c in "0123456789" for c in body):
        return None
    value = int(rest)
    return value if -(2**63) <= value <= LONG_MAX else None


PAYLOAD = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("male:fm,0123456789+- . ")), max_size=30),
    st.builds(
        lambda a, b: f"male:{a},female:{b}",
        st.integers(-(2**64), 2**64),
        st.integers(-(2**64), 2**64),
    ),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(PAYLOAD, min_size=1, max_size=20), st.integers(1, 3), st.integers(0, 7))
def test_positional_count_matches_plain_rule(spark, payloads, token, width):
    df = spark.createDataFrame([(p,) for p in payloads], "result string")
    got = [r[0] for r in df.select(positional_count("result", token, width)).collect()]
    assert got == [_python_count(p, token, width) for p in payloads]


@pytest.mark.parametrize("on_error", ["fail"])
def test_fail_mode_raises_on_malformed(spark, on_error):
    df = spark.createDataFrame(
        [(1, "2024-01-15 08:00:00", "gender", "male:3")],
        "record_id long, createTime string, task string, result string",
    ).withColumn("createTime", F.to_timestamp("createTime"))
    obs = dec.observations(df, GENDER, on_error=on_error)
    with pytest.raises(Exception, match="malformed gender payload"):
        obs.collect()
