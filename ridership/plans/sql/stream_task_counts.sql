SELECT task, window_start, window_start + INTERVAL 1 HOUR AS window_end, records FROM (SELECT task, date_trunc('hour', createTime AT TIME ZONE 'UTC') AS window_start, count(*) AS records FROM recognize_result WHERE createTime IS NOT NULL GROUP BY 1, 2) c WHERE window_start + INTERVAL 1 HOUR <= ((SELECT max(createTime) - INTERVAL 8 HOUR FROM recognize_result WHERE createTime IS NOT NULL) AT TIME ZONE 'UTC')
