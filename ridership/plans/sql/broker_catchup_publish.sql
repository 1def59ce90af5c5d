WITH due AS (
  SELECT * FROM recognize_result WHERE createTime >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND createTime < TIMESTAMPTZ '2025-04-03 00:00:00+00'
), delivered AS (
  SELECT exchange, routing_key, body ->> '$.time_day' AS time_day, body ->> '$.time_hour' AS time_hour FROM mq_messages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.time_day') = 'VARCHAR' AND json_type(body, '$.time_hour') = 'VARCHAR'
), all_messages_sums AS (
  SELECT task, date_trunc('hour', createTime) AS hour_start, CAST(sum(n0) AS BIGINT) AS s0, CAST(sum(n1) AS BIGINT) AS s1,
    CAST(sum(n2) AS BIGINT) AS s2,
    CAST(sum(n3) AS BIGINT) AS s3,
    CAST(sum(n4) AS BIGINT) AS s4,
    CAST(sum(n5) AS BIGINT) AS s5,
    CAST(sum(n6) AS BIGINT) AS s6,
    CAST(sum(n0 + n1 + CASE task WHEN 'age' THEN n2 + n3 + n4 + n5 + n6 ELSE 0 END) AS BIGINT) AS p
  FROM (SELECT task, createTime,
    CASE task WHEN 'gender' THEN CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END ELSE CASE WHEN regexp_full_match(substr(t[5], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[5], 7) AS BIGINT) END END AS n0,
    CASE task WHEN 'gender' THEN CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END ELSE CASE WHEN regexp_full_match(substr(t[6], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[6], 8) AS BIGINT) END END AS n1,
    CASE WHEN regexp_full_match(substr(t[7], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[7], 9) AS BIGINT) END AS n2,
    CASE WHEN regexp_full_match(substr(t[8], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[8], 9) AS BIGINT) END AS n3,
    CASE WHEN regexp_full_match(substr(t[9], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[9], 9) AS BIGINT) END AS n4,
    CASE WHEN regexp_full_match(substr(t[10], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[10], 9) AS BIGINT) END AS n5,
    CASE WHEN regexp_full_match(substr(t[4], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[4], 7) AS BIGINT) END AS n6
    FROM (SELECT *, string_split(result, ',') AS t FROM due WHERE task IN ('gender', 'age') AND createTime IS NOT NULL))
  WHERE n0 IS NOT NULL AND n1 IS NOT NULL AND (task = 'gender' OR (n2 IS NOT NULL AND n3 IS NOT NULL AND n4 IS NOT NULL AND n5 IS NOT NULL AND n6 IS NOT NULL))
  GROUP BY ALL
), all_messages AS (
  SELECT task AS report, hour_start,
    CASE task WHEN 'gender' THEN 'rabbitMQ_sexPercentOfHour' ELSE 'rabbitMQ_agePercentOfHour' END AS exchange,
    CASE task WHEN 'gender' THEN 'sexPercentOfHour' ELSE 'agePercentOfHour' END AS routing_key,
    CASE task WHEN 'gender' THEN to_json({'time_day': strftime(hour_start AT TIME ZONE 'UTC', '%Y-%m-%d'), 'time_hour': strftime(hour_start AT TIME ZONE 'UTC', ' %H'),
      'peopleNum': p, 'maleNum': s0, 'femaleNum': s1, 'malePercent': COALESCE(CAST(CASE WHEN (s0 < 0) <> (p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(s0 AS HUGEINT)) + abs(CAST(p AS HUGEINT))) // NULLIF(2 * abs(CAST(p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0), 'femalePercent': COALESCE(CAST(CASE WHEN (s1 < 0) <> (p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(s1 AS HUGEINT)) + abs(CAST(p AS HUGEINT))) // NULLIF(2 * abs(CAST(p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0)})
    ELSE to_json({'time_day': strftime(hour_start AT TIME ZONE 'UTC', '%Y-%m-%d'), 'time_hour': strftime(hour_start AT TIME ZONE 'UTC', ' %H'),
      'peopleNum': p, 'zeroAndSixPercent': COALESCE(CAST(CASE WHEN (s0 < 0) <> (p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(s0 AS HUGEINT)) + abs(CAST(p AS HUGEINT))) // NULLIF(2 * abs(CAST(p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0), 'sixAndTwelvePercent': COALESCE(CAST(CASE WHEN (s1 < 0) <> (p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(s1 AS HUGEINT)) + abs(CAST(p AS HUGEINT))) // NULLIF(2 * abs(CAST(p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0), 'twelveAndEighteenPercent': COALESCE(CAST(CASE WHEN (s2 < 0) <> (p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(s2 AS HUGEINT)) + abs(CAST(p AS HUGEINT))) // NULLIF(2 * abs(CAST(p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0), 'eighteenAndTwentyFivePercent': COALESCE(CAST(CASE WHEN (s3 < 0) <> (p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(s3 AS HUGEINT)) + abs(CAST(p AS HUGEINT))) // NULLIF(2 * abs(CAST(p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0), 'twentyFiveAndFortyPercent': COALESCE(CAST(CASE WHEN (s4 < 0) <> (p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(s4 AS HUGEINT)) + abs(CAST(p AS HUGEINT))) // NULLIF(2 * abs(CAST(p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0), 'fortyAndFiftyFivePercent': COALESCE(CAST(CASE WHEN (s5 < 0) <> (p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(s5 AS HUGEINT)) + abs(CAST(p AS HUGEINT))) // NULLIF(2 * abs(CAST(p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0), 'fiftyFivePercent': COALESCE(CAST(CASE WHEN (s6 < 0) <> (p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(s6 AS HUGEINT)) + abs(CAST(p AS HUGEINT))) // NULLIF(2 * abs(CAST(p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0)}) END AS body
  FROM all_messages_sums
)
SELECT * FROM all_messages m WHERE NOT EXISTS (
  SELECT 1 FROM delivered d WHERE d.exchange = m.exchange AND d.routing_key = m.routing_key
    AND d.time_day = m.body ->> '$.time_day' AND d.time_hour = m.body ->> '$.time_hour'
)
