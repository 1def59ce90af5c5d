SELECT record_id, strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time_text FROM recognize_result WHERE createTime IS NOT NULL
