WITH items AS (
    SELECT happened, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item
    FROM (SELECT fetched_at AT TIME ZONE 'UTC' AS happened, body FROM api_pages WHERE status = 200 AND json_valid(body))
    WHERE coalesce(json_type(body, '$.items') = 'ARRAY', false)
    UNION ALL
    SELECT publish_time AT TIME ZONE 'UTC', CASE WHEN json_valid(value) THEN CAST(value AS JSON) END FROM queue_messages
),
seen AS (
    SELECT happened, TRY_CAST(json_extract_string(item, '$.question_id') AS BIGINT) AS id,
           TRY_CAST(json_extract_string(item, '$.score') AS BIGINT) AS score,
           TRY_CAST(json_extract_string(item, '$.answer_count') AS BIGINT) AS answer_count
    FROM items
    WHERE json_type(item, '$.question_id') IN ('BIGINT', 'UBIGINT') AND json_type(item, '$.score') IN ('BIGINT', 'UBIGINT')
        AND json_type(item, '$.answer_count') IN ('BIGINT', 'UBIGINT')
),
latest AS (
    SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY id ORDER BY happened DESC, score DESC, answer_count DESC) = 1
)
SELECT s.id, CASE WHEN l.id IS NULL THEN s.score ELSE l.score END AS score,
       CASE WHEN l.id IS NULL THEN s.answer_count ELSE l.answer_count END AS answer_count, l.happened AS seen_at
FROM staging_questions s LEFT JOIN latest l ON l.id = s.id
