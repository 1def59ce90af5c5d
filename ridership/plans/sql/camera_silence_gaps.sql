SELECT cameraId, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 3600000000.0 AS gap_hours FROM (SELECT cameraId, t AS gap_start, lead(t) OVER (PARTITION BY cameraId ORDER BY t) AS gap_end FROM (SELECT DISTINCT cameraId, createTime AS t FROM recognize_result WHERE cameraId IS NOT NULL AND createTime IS NOT NULL) d) p WHERE gap_end - gap_start > INTERVAL 6 HOUR
