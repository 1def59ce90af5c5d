SELECT a.time_day, a.time_hour, CAST(sum(b.peopleNum) AS BIGINT) AS people_24h, CAST(sum(b.maleNum) AS BIGINT) AS male_24h, COALESCE(CAST(CASE WHEN (sum(b.maleNum) < 0) <> (sum(b.peopleNum) < 0) THEN -1 ELSE 1 END * ((200 * abs(CAST(sum(b.maleNum) AS HUGEINT)) + abs(CAST(sum(b.peopleNum) AS HUGEINT))) // NULLIF(2 * abs(CAST(sum(b.peopleNum) AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) AS malePercent_24h FROM (SELECT CAST(time_day || ' ' || trim(time_hour) || ':00:00' AS TIMESTAMP) AS hs, * FROM (SELECT strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d') AS time_day, ' ' || strftime(createTime AT TIME ZONE 'UTC', '%H') AS time_hour, CAST(sum(maleNum) AS BIGINT) AS maleNum, CAST(sum(femaleNum) AS BIGINT) AS femaleNum, CAST(sum(peopleNum) AS BIGINT) AS peopleNum FROM (SELECT *, maleNum + femaleNum AS peopleNum FROM (SELECT *, CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END AS maleNum, CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END AS femaleNum FROM (SELECT *, string_split(result, ',') AS t FROM recognize_result WHERE task = 'gender') s) d WHERE createTime IS NOT NULL AND maleNum IS NOT NULL AND femaleNum IS NOT NULL) o GROUP BY 1, 2) t) a JOIN (SELECT CAST(time_day || ' ' || trim(time_hour) || ':00:00' AS TIMESTAMP) AS hs, * FROM (SELECT strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d') AS time_day, ' ' || strftime(createTime AT TIME ZONE 'UTC', '%H') AS time_hour, CAST(sum(maleNum) AS BIGINT) AS maleNum, CAST(sum(femaleNum) AS BIGINT) AS femaleNum, CAST(sum(peopleNum) AS BIGINT) AS peopleNum FROM (SELECT *, maleNum + femaleNum AS peopleNum FROM (SELECT *, CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END AS maleNum, CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END AS femaleNum FROM (SELECT *, string_split(result, ',') AS t FROM recognize_result WHERE task = 'gender') s) d WHERE createTime IS NOT NULL AND maleNum IS NOT NULL AND femaleNum IS NOT NULL) o GROUP BY 1, 2) t) b ON b.hs > a.hs - INTERVAL 24 HOUR AND b.hs <= a.hs GROUP BY a.time_day, a.time_hour
