WITH c AS (SELECT r.report, h.hour_start FROM (SELECT unnest(['gender', 'age']) AS report) r, (SELECT unnest(generate_series(TIMESTAMP '2025-03-03 00:00:00', TIMESTAMP '2025-03-30 23:00:00', INTERVAL 1 HOUR)) AS hour_start) h), j AS (SELECT report, hour_start AT TIME ZONE 'UTC' AS hour_start, status, started_at, run_id FROM job_runs) SELECT c.report, c.hour_start, (SELECT count(*) FROM j WHERE j.report = c.report AND j.hour_start = c.hour_start) AS attempts, (SELECT status FROM j WHERE j.report = c.report AND j.hour_start = c.hour_start ORDER BY started_at DESC, run_id DESC LIMIT 1) AS last_status FROM c WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.report = c.report AND j.hour_start = c.hour_start AND j.status = 'ok')
