SELECT task, strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d') AS time_day, ' ' || strftime(createTime AT TIME ZONE 'UTC', '%H') AS time_hour, count(*) AS records, count(*) FILTER (WHERE (storeTime AT TIME ZONE 'UTC') >= date_trunc('hour', createTime AT TIME ZONE 'UTC') + INTERVAL 9 HOUR) AS late_records FROM recognize_result WHERE task IN ('gender', 'age') AND createTime IS NOT NULL GROUP BY 1, 2, 3
