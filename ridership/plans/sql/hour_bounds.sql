SELECT as_of, date_trunc('hour', (as_of AT TIME ZONE 'UTC') - INTERVAL 8 HOUR) - INTERVAL 1 HOUR AS hour_start, date_trunc('hour', (as_of AT TIME ZONE 'UTC') - INTERVAL 8 HOUR) AS hour_end FROM (SELECT DISTINCT storeTime AS as_of FROM recognize_result) r
