SELECT task, count(*) AS records, lower(trim(task, ' ')) AS normalized, COALESCE(task IN ('gender', 'age'), false) AS used FROM recognize_result GROUP BY task
