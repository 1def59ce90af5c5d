SELECT strftime(h, '%Y-%m-%d') AS time_day, ' ' || strftime(h, '%H') AS time_hour FROM (SELECT unnest(generate_series(TIMESTAMP '2025-03-03 00:00:00', TIMESTAMP '2025-04-02 23:00:00', INTERVAL 1 HOUR)) AS h) s WHERE (strftime(h, '%Y-%m-%d'), ' ' || strftime(h, '%H')) NOT IN (SELECT (time_day, time_hour) FROM (SELECT strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d') AS time_day, ' ' || strftime(createTime AT TIME ZONE 'UTC', '%H') AS time_hour, CAST(sum(maleNum) AS BIGINT) AS maleNum, CAST(sum(femaleNum) AS BIGINT) AS femaleNum, CAST(sum(peopleNum) AS BIGINT) AS peopleNum FROM (SELECT *, maleNum + femaleNum AS peopleNum FROM (SELECT *, CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END AS maleNum, CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END AS femaleNum FROM (SELECT *, string_split(result, ',') AS t FROM recognize_result WHERE task = 'gender') s) d WHERE createTime IS NOT NULL AND maleNum IS NOT NULL AND femaleNum IS NOT NULL) o GROUP BY 1, 2) t)
