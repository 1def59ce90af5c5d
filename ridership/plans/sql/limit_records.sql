SELECT record_id, createTime, storeTime, result FROM recognize_result WHERE task = 'gender' AND createTime IS NOT NULL ORDER BY createTime ASC NULLS FIRST, record_id ASC NULLS FIRST, storeTime ASC NULLS FIRST, result ASC NULLS FIRST LIMIT 100
