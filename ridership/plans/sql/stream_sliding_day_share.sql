WITH h AS (SELECT date_trunc('hour', createTime AT TIME ZONE 'UTC') AS hs, sum(peopleNum) AS p, sum(maleNum) AS m FROM (SELECT *, maleNum + femaleNum AS peopleNum FROM (SELECT *, CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END AS maleNum, CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END AS femaleNum FROM (SELECT *, string_split(result, ',') AS t FROM recognize_result WHERE task = 'gender') s) d WHERE createTime IS NOT NULL AND maleNum IS NOT NULL AND femaleNum IS NOT NULL) o GROUP BY 1), w AS (SELECT DISTINCT hs - INTERVAL (k) HOUR AS ws FROM h, range(0, 24) r(k)) SELECT w.ws AS window_start, w.ws + INTERVAL 24 HOUR AS window_end, CAST(sum(h.p) AS BIGINT) AS peopleNum, CAST(sum(h.m) AS BIGINT) AS maleNum, COALESCE(CAST(CASE WHEN (sum(h.m) < 0) <> (sum(h.p) < 0) THEN -1 ELSE 1 END * ((200 * abs(CAST(sum(h.m) AS HUGEINT)) + abs(CAST(sum(h.p) AS HUGEINT))) // NULLIF(2 * abs(CAST(sum(h.p) AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) AS malePercent FROM w JOIN h ON h.hs >= w.ws AND h.hs < w.ws + INTERVAL 24 HOUR WHERE w.ws + INTERVAL 24 HOUR <= ((SELECT max(createTime) - INTERVAL 8 HOUR FROM recognize_result WHERE task = 'gender' AND createTime IS NOT NULL) AT TIME ZONE 'UTC') GROUP BY w.ws
