SELECT record_id, sum(n) AS copies, count(*) AS versions, min(first_store) AS first_store, max(first_store) AS last_store FROM (SELECT record_id, createTime, task, result, cameraId, storeTime, count(*) AS n, storeTime AS first_store FROM recognize_result GROUP BY ALL) v GROUP BY record_id HAVING sum(n) >= 2
