SELECT record_id, strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d') AS time_day FROM recognize_result WHERE createTime IS NOT NULL
