SELECT report, CAST(hour_start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS runs, count(*) FILTER (WHERE status = 'ok') AS ok_runs, count(*) FILTER (WHERE status = 'failed') AS failed_runs, count(*) FILTER (WHERE status = 'running') AS running_runs, avg(date_diff('microsecond', started_at, finished_at) / 1e6) AS avg_seconds FROM job_runs GROUP BY 1, 2
