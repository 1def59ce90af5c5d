WITH payloads AS (
  SELECT 'recognize_result' AS source, task, result FROM recognize_result
  UNION ALL SELECT 'recognize_export', task, result FROM recognize_export
  UNION ALL SELECT 'recognize_export_main', task, result FROM recognize_export_main
), tokens AS (
  SELECT source, task, generate_subscripts(t, 1) AS position, unnest(t) AS token
  FROM (SELECT source, task, string_split(result, ',') AS t FROM payloads WHERE result IS NOT NULL)
), labelled AS (
  SELECT *, regexp_extract(token, '^.*:', 0, 's') AS label FROM tokens
), numbered AS (
  SELECT *, CASE WHEN regexp_full_match(substr(token, length(label) + 1), '[+-]?[0-9]+')
    THEN TRY_CAST(substr(token, length(label) + 1) AS BIGINT) END AS number FROM labelled
)
SELECT source, task, CAST(position AS INTEGER) AS position, label, count(*) AS tokens, CAST(length(label) AS INTEGER) AS prefix_width,
  count(number) AS integers, min(number) AS min_value, max(number) AS max_value
FROM numbered GROUP BY source, task, position, label
