WITH exported AS (
  SELECT _id."$oid" AS record_id, createTime."$date" AS createTime, task, result, cameraId FROM recognize_export
  UNION ALL
  SELECT _id."$oid" AS record_id, createTime."$date" AS createTime, task, result, cameraId FROM recognize_export_main
)
SELECT 'stored' AS source, CAST(record_id AS VARCHAR) AS record_id, createTime, task, result, cameraId FROM recognize_result
UNION ALL
SELECT 'export', e.* FROM (SELECT DISTINCT * FROM exported) e
WHERE NOT EXISTS (
  SELECT 1 FROM recognize_result r WHERE r.cameraId = e.cameraId AND r.createTime = e.createTime AND r.result = e.result
)
