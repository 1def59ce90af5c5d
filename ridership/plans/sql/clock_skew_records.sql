SELECT record_id, cameraId, task, createTime, storeTime FROM recognize_result WHERE createTime IS NOT NULL AND (createTime > storeTime OR storeTime - createTime > INTERVAL 30 DAY)
