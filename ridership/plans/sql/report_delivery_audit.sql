WITH due AS (
  SELECT report, hour_start FROM (VALUES ('gender', 'rabbitMQ_sexPercentOfHour'), ('age', 'rabbitMQ_agePercentOfHour')) r(report, exchange),
    generate_series(TIMESTAMPTZ '2025-03-03 00:00:00+00', TIMESTAMPTZ '2025-04-02 23:00:00+00', INTERVAL 1 HOUR) h(hour_start)
), decoded AS (
  SELECT task, date_trunc('hour', createTime) AS hour_start, CASE task
    WHEN 'gender' THEN CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END
    WHEN 'age' THEN CASE WHEN regexp_full_match(substr(t[5], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[5], 7) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[6], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[6], 8) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[7], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[7], 9) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[8], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[8], 9) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[9], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[9], 9) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[10], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[10], 9) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[4], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[4], 7) AS BIGINT) END END AS people
  FROM (SELECT *, string_split(result, ',') AS t FROM recognize_result WHERE createTime IS NOT NULL)
), sent AS (
  SELECT CASE exchange WHEN 'rabbitMQ_sexPercentOfHour' THEN 'gender' ELSE 'age' END AS report, msg_id, exchange, routing_key,
    body ->> '$.time_day' AS time_day, body ->> '$.time_hour' AS time_hour
  FROM mq_messages
  WHERE (exchange, routing_key) IN (('rabbitMQ_sexPercentOfHour', 'sexPercentOfHour'), ('rabbitMQ_agePercentOfHour', 'agePercentOfHour'))
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.time_day') = 'VARCHAR' AND json_type(body, '$.time_hour') = 'VARCHAR'
), records AS (
  SELECT task AS report, hour_start, count(*) AS records FROM decoded WHERE people IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT report, hour_start, count(*) AS ok_runs FROM job_runs WHERE status = 'ok' GROUP BY ALL
), delivered AS (
  SELECT report, time_day, time_hour, count(DISTINCT msg_id) AS messages, count(DISTINCT queue) AS queues
  FROM sent s LEFT JOIN queue_bindings b ON b.exchange = s.exchange AND b.binding_key = s.routing_key GROUP BY ALL
), counted AS (
  SELECT d.report, d.hour_start, COALESCE(records, 0) AS records, COALESCE(ok_runs, 0) AS ok_runs, COALESCE(messages, 0) AS messages, COALESCE(queues, 0) AS queues
  FROM due d LEFT JOIN records r ON r.report = d.report AND r.hour_start = d.hour_start
    LEFT JOIN runs j ON j.report = d.report AND j.hour_start = d.hour_start
    LEFT JOIN delivered m ON m.report = d.report AND m.time_day = strftime(d.hour_start AT TIME ZONE 'UTC', '%Y-%m-%d') AND m.time_hour = strftime(d.hour_start AT TIME ZONE 'UTC', ' %H')
)
SELECT *, CASE WHEN records = 0 THEN 'records' WHEN ok_runs = 0 THEN 'run' WHEN messages = 0 THEN 'message' WHEN queues = 0 THEN 'queue' END AS lost_at FROM counted
