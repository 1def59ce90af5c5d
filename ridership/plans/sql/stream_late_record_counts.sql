SELECT window_start, records, late_records FROM (SELECT date_trunc('hour', storeTime AT TIME ZONE 'UTC') AS window_start, count(*) AS records, count(*) FILTER (WHERE (storeTime AT TIME ZONE 'UTC') >= date_trunc('hour', createTime AT TIME ZONE 'UTC') + INTERVAL 9 HOUR) AS late_records FROM recognize_result WHERE createTime IS NOT NULL GROUP BY 1) c WHERE window_start + INTERVAL 1 HOUR <= ((SELECT max(storeTime) - INTERVAL 1 HOUR FROM recognize_result WHERE createTime IS NOT NULL) AT TIME ZONE 'UTC')
