SELECT CAST(row_number() OVER (ORDER BY peopleNum DESC, cameraId ASC) AS INTEGER) AS rank, cameraId, peopleNum FROM (SELECT cameraId, CAST(sum(peopleNum) AS BIGINT) AS peopleNum FROM (SELECT *, maleNum + femaleNum AS peopleNum FROM (SELECT *, CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END AS maleNum, CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END AS femaleNum FROM (SELECT *, string_split(result, ',') AS t FROM recognize_result WHERE task = 'gender') s) d WHERE createTime IS NOT NULL AND maleNum IS NOT NULL AND femaleNum IS NOT NULL) o WHERE cameraId IS NOT NULL GROUP BY 1) c ORDER BY peopleNum DESC, cameraId ASC LIMIT 10
