WITH received AS (
  SELECT DISTINCT m.msg_id, m.exchange, m.body, m.published_at, body ->> '$.time_day' AS time_day, body ->> '$.time_hour' AS time_hour
  FROM mq_messages m JOIN queue_bindings b ON b.exchange = m.exchange AND b.binding_key = m.routing_key
  WHERE b.queue = 'dashboard_feed' AND m.exchange IN ('rabbitMQ_sexPercentOfHour', 'rabbitMQ_agePercentOfHour')
    AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.time_day') = 'VARCHAR' AND json_type(body, '$.time_hour') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY m.exchange, time_day, time_hour ORDER BY published_at DESC, msg_id DESC) = 1
), gender AS (SELECT * FROM received WHERE exchange = 'rabbitMQ_sexPercentOfHour'),
  age AS (SELECT * FROM received WHERE exchange = 'rabbitMQ_agePercentOfHour'),
  gender_values AS (
  SELECT time_day, time_hour, CASE WHEN json_type(body, '$.peopleNum') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(body ->> '$.peopleNum' AS BIGINT) END AS gender_people,
    CASE WHEN json_type(body, '$.malePercent') <> 'VARCHAR' THEN TRY_CAST(body ->> '$.malePercent' AS DOUBLE) END AS malePercent, CASE WHEN json_type(body, '$.femalePercent') <> 'VARCHAR' THEN TRY_CAST(body ->> '$.femalePercent' AS DOUBLE) END AS femalePercent FROM gender
), age_values AS (
  SELECT time_day, time_hour, CASE WHEN json_type(body, '$.peopleNum') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(body ->> '$.peopleNum' AS BIGINT) END AS age_people,
    CASE WHEN json_type(body, '$.zeroAndSixPercent') <> 'VARCHAR' THEN TRY_CAST(body ->> '$.zeroAndSixPercent' AS DOUBLE) END AS zeroAndSixPercent,
    CASE WHEN json_type(body, '$.sixAndTwelvePercent') <> 'VARCHAR' THEN TRY_CAST(body ->> '$.sixAndTwelvePercent' AS DOUBLE) END AS sixAndTwelvePercent,
    CASE WHEN json_type(body, '$.twelveAndEighteenPercent') <> 'VARCHAR' THEN TRY_CAST(body ->> '$.twelveAndEighteenPercent' AS DOUBLE) END AS twelveAndEighteenPercent,
    CASE WHEN json_type(body, '$.eighteenAndTwentyFivePercent') <> 'VARCHAR' THEN TRY_CAST(body ->> '$.eighteenAndTwentyFivePercent' AS DOUBLE) END AS eighteenAndTwentyFivePercent,
    CASE WHEN json_type(body, '$.twentyFiveAndFortyPercent') <> 'VARCHAR' THEN TRY_CAST(body ->> '$.twentyFiveAndFortyPercent' AS DOUBLE) END AS twentyFiveAndFortyPercent,
    CASE WHEN json_type(body, '$.fortyAndFiftyFivePercent') <> 'VARCHAR' THEN TRY_CAST(body ->> '$.fortyAndFiftyFivePercent' AS DOUBLE) END AS fortyAndFiftyFivePercent,
    CASE WHEN json_type(body, '$.fiftyFivePercent') <> 'VARCHAR' THEN TRY_CAST(body ->> '$.fiftyFivePercent' AS DOUBLE) END AS fiftyFivePercent FROM age
)
SELECT time_day, time_hour, gender_people, age_people, malePercent, femalePercent, zeroAndSixPercent, sixAndTwelvePercent, twelveAndEighteenPercent, eighteenAndTwentyFivePercent, twentyFiveAndFortyPercent, fortyAndFiftyFivePercent, fiftyFivePercent
FROM gender_values FULL OUTER JOIN age_values USING (time_day, time_hour)
