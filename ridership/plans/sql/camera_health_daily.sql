WITH latest AS (
  SELECT *, string_split(result, ',') AS t FROM recognize_result
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY storeTime DESC, createTime NULLS FIRST, task NULLS FIRST, result NULLS FIRST, cameraId NULLS FIRST) = 1
), judged AS (
  SELECT cameraId, CAST(storeTime AT TIME ZONE 'UTC' AS DATE) AS day, createTime, storeTime,
    createTime IS NULL OR createTime > storeTime OR storeTime - createTime > INTERVAL 30 DAYS AS wrong,
    CASE task WHEN 'gender' THEN (CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END) IS NULL
      WHEN 'age' THEN (CASE WHEN regexp_full_match(substr(t[5], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[5], 7) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(substr(t[6], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[6], 8) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(substr(t[7], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[7], 9) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(substr(t[8], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[8], 9) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(substr(t[9], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[9], 9) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(substr(t[10], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[10], 9) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(substr(t[4], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[4], 7) AS BIGINT) END) IS NULL ELSE false END AS unreadable
  FROM latest
), counts AS (
  SELECT cameraId, day, count(*) AS records, count(*) FILTER (WHERE unreadable) AS unreadable, count(*) FILTER (WHERE wrong) AS wrong_clock,
    count(*) FILTER (WHERE NOT wrong AND storeTime >= date_trunc('hour', createTime) + INTERVAL 9 HOUR) AS late
  FROM judged GROUP BY ALL
), days AS (
  SELECT i.cameraId, CAST(d.day AS DATE) AS day, i.site, i.elevator
  FROM generate_series(TIMESTAMP '2025-03-03', TIMESTAMP '2025-04-02', INTERVAL 1 DAY) d(day), camera_installs i
  WHERE (i.installed_at AT TIME ZONE 'UTC') < d.day + INTERVAL 1 DAY AND (i.removed_at IS NULL OR (i.removed_at AT TIME ZONE 'UTC') > d.day)
    AND i.cameraId IN (SELECT cameraId FROM latest WHERE cameraId IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY i.cameraId, d.day ORDER BY i.installed_at DESC, i.install_id DESC) = 1
), filled AS (
  SELECT d.*, COALESCE(records, 0) AS records, COALESCE(unreadable, 0) AS unreadable, COALESCE(wrong_clock, 0) AS wrong_clock, COALESCE(late, 0) AS late
  FROM days d LEFT JOIN counts c ON c.cameraId = d.cameraId AND c.day = d.day
), runs AS (
  SELECT *, count(*) FILTER (WHERE records > 0) OVER (PARTITION BY cameraId ORDER BY day) AS run FROM filled
)
SELECT * EXCLUDE (run), count(*) FILTER (WHERE records = 0) OVER (PARTITION BY cameraId, run ORDER BY day) AS silent_days FROM runs
