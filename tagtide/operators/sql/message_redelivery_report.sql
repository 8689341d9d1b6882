-- message_redelivery_report: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH m AS (
    SELECT message_id, received_at AT TIME ZONE 'UTC' AS received_at, value AS v, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj
    FROM queue_messages
),
q AS (
    SELECT *, CASE WHEN obj THEN json_type(v, '$.question_id') END AS k_question_id FROM m
)
SELECT TRY_CAST(json_extract_string(v, '$.question_id') AS BIGINT) AS question_id, count(*) AS deliveries,
       count(DISTINCT message_id) AS messages, count(DISTINCT v) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM q WHERE (k_question_id IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.question_id') AS BIGINT) IS NOT NULL)
GROUP BY 1
