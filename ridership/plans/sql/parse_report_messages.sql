SELECT msg_id, published_at, json_extract_string(body, '$.time_day') AS time_day, json_extract_string(body, '$.time_hour') AS time_hour, CASE WHEN json_type(body, '$.peopleNum') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.peopleNum') AS BIGINT) END AS peopleNum, CASE WHEN json_type(body, '$.maleNum') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.maleNum') AS BIGINT) END AS maleNum, CASE WHEN json_type(body, '$.femaleNum') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.femaleNum') AS BIGINT) END AS femaleNum, CASE WHEN json_type(body, '$.malePercent') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.malePercent') AS DOUBLE) END AS malePercent, CASE WHEN json_type(body, '$.femalePercent') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.femalePercent') AS DOUBLE) END AS femalePercent FROM mq_messages WHERE exchange = 'rabbitMQ_sexPercentOfHour' AND routing_key = 'sexPercentOfHour' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
