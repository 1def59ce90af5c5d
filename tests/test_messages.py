"""Report messages parsed back into rows."""

from ridership.operators.messages import parse_gender_reports
from ridership.specs import GENDER


def test_mistyped_fields_are_null_and_incomplete_bodies_give_no_row(spark):
    # Bodies made up for the test.
    bodies = [
        '{"time_day":"2025-03-03","time_hour":" 08","peopleNum":3,"malePercent":0.5}',
        '{"time_day":{"a":1},"time_hour":8,"peopleNum":"3","malePercent":"NaN"}',
        '{"time_hour":" 08"} and more',
        '{"time_hour":" 08"},{"time_hour":" 09"}',
        '{"time_hour":" 08"',
        '[1]',
        None,
    ]
    rows = [(i, None, GENDER.exchange, GENDER.routing_key, b) for i, b in enumerate(bodies)]
    log = spark.createDataFrame(rows, "msg_id bigint, published_at timestamp, exchange string, routing_key string, body string")
    parsed = parse_gender_reports(log, GENDER).select("msg_id", "time_day", "time_hour", "peopleNum", "malePercent")
    assert sorted(map(tuple, parsed.collect())) == [(0, "2025-03-03", " 08", 3, 0.5), (1, None, None, None, None)]
