SELECT record_id, createTime, task, result, cameraId, storeTime FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY storeTime DESC, createTime ASC NULLS FIRST, task ASC NULLS FIRST, result ASC NULLS FIRST, cameraId ASC NULLS FIRST) AS rn FROM recognize_result) x WHERE rn = 1) l
