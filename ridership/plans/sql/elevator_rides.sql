WITH latest AS (
  SELECT createTime, task, result, cameraId FROM recognize_result
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY storeTime DESC, createTime NULLS FIRST, task NULLS FIRST, result NULLS FIRST, cameraId NULLS FIRST) = 1
), decoded AS (
  SELECT cameraId, createTime, CASE task
    WHEN 'gender' THEN CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END
    WHEN 'age' THEN CASE WHEN regexp_full_match(substr(t[5], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[5], 7) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[6], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[6], 8) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[7], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[7], 9) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[8], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[8], 9) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[9], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[9], 9) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[10], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[10], 9) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[4], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[4], 7) AS BIGINT) END END AS people
  FROM (SELECT *, string_split(result, ',') AS t FROM latest WHERE createTime IS NOT NULL AND cameraId IS NOT NULL)
), marked AS (
  SELECT *, CASE WHEN createTime - lag(createTime) OVER w < INTERVAL 60 SECONDS THEN 0 ELSE 1 END AS starts
  FROM decoded WHERE people > 0 WINDOW w AS (PARTITION BY cameraId ORDER BY createTime)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY cameraId ORDER BY createTime ROWS UNBOUNDED PRECEDING) AS ride FROM marked
)
SELECT cameraId, min(createTime) AS ride_start, max(createTime) AS ride_end, count(*) AS sightings, max(people) AS people
FROM numbered GROUP BY cameraId, ride
