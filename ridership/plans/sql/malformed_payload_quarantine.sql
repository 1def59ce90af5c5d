SELECT record_id, task, createTime, result, reason FROM (SELECT *, CASE WHEN result IS NULL THEN 'null' ELSE COALESCE(CASE WHEN t[1] IS NULL THEN 'missing_token' WHEN length(t[1]) <= 5 THEN 'empty_number' WHEN NOT regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN 'not_integer' WHEN TRY_CAST(substr(t[1], 6) AS BIGINT) IS NULL THEN 'overflow' END, CASE WHEN t[2] IS NULL THEN 'missing_token' WHEN length(t[2]) <= 7 THEN 'empty_number' WHEN NOT regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN 'not_integer' WHEN TRY_CAST(substr(t[2], 8) AS BIGINT) IS NULL THEN 'overflow' END) END AS reason FROM (SELECT *, string_split(result, ',') AS t FROM recognize_result WHERE task = 'gender') s UNION ALL SELECT *, CASE WHEN result IS NULL THEN 'null' ELSE COALESCE(CASE WHEN t[4] IS NULL THEN 'missing_token' WHEN length(t[4]) <= 6 THEN 'empty_number' WHEN NOT regexp_full_match(substr(t[4], 7), '[+-]?[0-9]+') THEN 'not_integer' WHEN TRY_CAST(substr(t[4], 7) AS BIGINT) IS NULL THEN 'overflow' END, CASE WHEN t[5] IS NULL THEN 'missing_token' WHEN length(t[5]) <= 6 THEN 'empty_number' WHEN NOT regexp_full_match(substr(t[5], 7), '[+-]?[0-9]+') THEN 'not_integer' WHEN TRY_CAST(substr(t[5], 7) AS BIGINT) IS NULL THEN 'overflow' END, CASE WHEN t[6] IS NULL THEN 'missing_token' WHEN length(t[6]) <= 7 THEN 'empty_number' WHEN NOT regexp_full_match(substr(t[6], 8), '[+-]?[0-9]+') THEN 'not_integer' WHEN TRY_CAST(substr(t[6], 8) AS BIGINT) IS NULL THEN 'overflow' END, CASE WHEN t[7] IS NULL THEN 'missing_token' WHEN length(t[7]) <= 8 THEN 'empty_number' WHEN NOT regexp_full_match(substr(t[7], 9), '[+-]?[0-9]+') THEN 'not_integer' WHEN TRY_CAST(substr(t[7], 9) AS BIGINT) IS NULL THEN 'overflow' END, CASE WHEN t[8] IS NULL THEN 'missing_token' WHEN length(t[8]) <= 8 THEN 'empty_number' WHEN NOT regexp_full_match(substr(t[8], 9), '[+-]?[0-9]+') THEN 'not_integer' WHEN TRY_CAST(substr(t[8], 9) AS BIGINT) IS NULL THEN 'overflow' END, CASE WHEN t[9] IS NULL THEN 'missing_token' WHEN length(t[9]) <= 8 THEN 'empty_number' WHEN NOT regexp_full_match(substr(t[9], 9), '[+-]?[0-9]+') THEN 'not_integer' WHEN TRY_CAST(substr(t[9], 9) AS BIGINT) IS NULL THEN 'overflow' END, CASE WHEN t[10] IS NULL THEN 'missing_token' WHEN length(t[10]) <= 8 THEN 'empty_number' WHEN NOT regexp_full_match(substr(t[10], 9), '[+-]?[0-9]+') THEN 'not_integer' WHEN TRY_CAST(substr(t[10], 9) AS BIGINT) IS NULL THEN 'overflow' END) END AS reason FROM (SELECT *, string_split(result, ',') AS t FROM recognize_result WHERE task = 'age') s) q WHERE reason IS NOT NULL
