SELECT exchange, routing_key, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages, count(*) FILTER (WHERE body IS NULL) AS null_bodies FROM mq_messages GROUP BY 1, 2, 3
