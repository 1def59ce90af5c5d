SELECT cameraId, time_day, time_hour, peopleNum, maleNum, femaleNum, COALESCE(CAST(CASE WHEN (maleNum < 0) <> (peopleNum < 0) THEN -1 ELSE 1 END * ((200 * abs(CAST(maleNum AS HUGEINT)) + abs(CAST(peopleNum AS HUGEINT))) // NULLIF(2 * abs(CAST(peopleNum AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) AS malePercent, COALESCE(CAST(CASE WHEN (femaleNum < 0) <> (peopleNum < 0) THEN -1 ELSE 1 END * ((200 * abs(CAST(femaleNum AS HUGEINT)) + abs(CAST(peopleNum AS HUGEINT))) // NULLIF(2 * abs(CAST(peopleNum AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) AS femalePercent FROM (SELECT cameraId, strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d') AS time_day, ' ' || strftime(createTime AT TIME ZONE 'UTC', '%H') AS time_hour, CAST(sum(peopleNum) AS BIGINT) AS peopleNum, CAST(sum(maleNum) AS BIGINT) AS maleNum, CAST(sum(femaleNum) AS BIGINT) AS femaleNum FROM (SELECT *, maleNum + femaleNum AS peopleNum FROM (SELECT *, CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END AS maleNum, CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END AS femaleNum FROM (SELECT *, string_split(result, ',') AS t FROM recognize_result WHERE task = 'gender') s) d WHERE createTime IS NOT NULL AND maleNum IS NOT NULL AND femaleNum IS NOT NULL) o GROUP BY 1, 2, 3) t
