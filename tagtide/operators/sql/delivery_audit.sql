WITH pages AS (
    SELECT fetched_at AT TIME ZONE 'UTC' AS happened, body FROM api_pages WHERE tag IS NULL AND status = 200 AND json_valid(body)
),
items AS (
    SELECT happened, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM pages
    WHERE coalesce(json_type(body, '$.items') = 'ARRAY', false)
),
published AS (
    SELECT TRY_CAST(json_extract_string(item, '$.question_id') AS BIGINT) AS question_id, min(happened) AS published_at
    FROM items WHERE json_type(item, '$.question_id') IN ('BIGINT', 'UBIGINT') GROUP BY 1
),
log AS (
    SELECT received_at AT TIME ZONE 'UTC' AS happened, CASE WHEN json_valid(value) THEN value END AS v FROM queue_messages
),
received AS (
    SELECT TRY_CAST(json_extract_string(v, '$.question_id') AS BIGINT) AS question_id, min(happened) AS received_at
    FROM log WHERE json_type(v, '$.question_id') IN ('BIGINT', 'UBIGINT') GROUP BY 1
)
SELECT question_id, published_at, received_at,
       CASE WHEN received_at IS NULL THEN 'lost' WHEN received_at > published_at + INTERVAL 24 HOUR THEN 'late'
            ELSE 'delivered' END AS outcome
FROM published LEFT JOIN received USING (question_id)
WHERE question_id IS NOT NULL
