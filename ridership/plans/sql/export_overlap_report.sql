WITH exported AS (
  SELECT _id."$oid" AS record_id, createTime."$date" AS createTime, task, result, cameraId FROM recognize_export
  UNION ALL
  SELECT _id."$oid" AS record_id, createTime."$date" AS createTime, task, result, cameraId FROM recognize_export_main
), e AS (
  SELECT cameraId, createTime, result, count(*) AS n, count(*) FILTER (task = 'gender') AS gender FROM exported GROUP BY ALL
), s AS (
  SELECT cameraId, createTime, result, count(*) AS n, count(*) FILTER (task = 'gender') AS gender FROM recognize_result GROUP BY ALL
), both_sides AS (
  SELECT s.*, e.n AS export_rows, e.gender AS export_gender, string_split(s.result, ',') AS t
  FROM s JOIN e ON s.cameraId = e.cameraId AND s.createTime = e.createTime AND s.result = e.result
)
SELECT cameraId, createTime, result, n AS stored_rows, export_rows,
  COALESCE(CASE WHEN gender > 0 THEN (CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END
    + CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END) * export_gender END, 0) AS people_again
FROM both_sides
