SELECT DISTINCT * FROM (SELECT _id['$oid'] AS record_id, createTime['$date'] AS createTime, task, result, cameraId FROM recognize_export) f
