SELECT strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d') AS time_day, ' ' || strftime(createTime AT TIME ZONE 'UTC', '%H') AS time_hour, task, count(*) AS records FROM recognize_result WHERE createTime IS NOT NULL GROUP BY 1, 2, 3
