SELECT record_id, CASE WHEN maleNum IS NOT NULL AND femaleNum IS NOT NULL THEN maleNum END AS maleNum, CASE WHEN maleNum IS NOT NULL AND femaleNum IS NOT NULL THEN femaleNum END AS femaleNum, COALESCE(maleNum IS NOT NULL AND femaleNum IS NOT NULL, false) AS valid FROM (SELECT *, CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END AS maleNum, CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END AS femaleNum FROM (SELECT *, string_split(result, ',') AS t FROM recognize_result WHERE task = 'gender') s) d
