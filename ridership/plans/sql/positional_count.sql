SELECT record_id, CASE WHEN regexp_full_match(substr(string_split(result, ',')[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(string_split(result, ',')[2], 8) AS BIGINT) END AS count FROM recognize_result
