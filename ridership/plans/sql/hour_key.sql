SELECT record_id, ' ' || strftime(createTime AT TIME ZONE 'UTC', '%H') AS time_hour FROM recognize_result WHERE createTime IS NOT NULL
