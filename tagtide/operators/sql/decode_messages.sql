-- decode_messages: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH m AS (
    SELECT message_id, delivery_attempt, received_at AT TIME ZONE 'UTC' AS received_at, value AS v,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj
    FROM queue_messages
),
k AS (SELECT *, CASE WHEN obj THEN json_type(v, '$.question_id') END AS k_question_id, CASE WHEN obj THEN json_type(v, '$.title') END AS k_title, CASE WHEN obj THEN json_type(v, '$.creation_date') END AS k_creation_date, CASE WHEN obj THEN json_type(v, '$.tags') END AS k_tags, CASE WHEN obj THEN json_type(v, '$.score') END AS k_score, CASE WHEN obj THEN json_type(v, '$.answer_count') END AS k_answer_count, CASE WHEN obj AND json_type(v, '$.tags') = 'ARRAY' THEN json_type(v, '$.tags[*]') END AS k_elems FROM m)
SELECT message_id, delivery_attempt, received_at, obj AS parsed,
       CASE WHEN obj THEN list_sort(json_keys(v)) END AS keys,
       CASE WHEN (k_question_id IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.question_id') AS BIGINT) IS NOT NULL) THEN TRY_CAST(json_extract_string(v, '$.question_id') AS BIGINT) END AS question_id,
       CASE WHEN k_title = 'VARCHAR' THEN json_extract_string(v, '$.title') END AS title,
       CASE WHEN (k_creation_date IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.creation_date') AS BIGINT) IS NOT NULL) THEN TRY_CAST(json_extract_string(v, '$.creation_date') AS BIGINT) END AS creation_date,
       CASE WHEN k_tags = 'ARRAY' AND len(list_filter(k_elems, lambda x: x NOT IN ('VARCHAR', 'NULL'))) = 0
            THEN json_extract_string(v, '$.tags[*]') END AS tags,
       CASE WHEN (k_score IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.score') AS BIGINT) IS NOT NULL) THEN TRY_CAST(json_extract_string(v, '$.score') AS BIGINT) END AS score,
       CASE WHEN (k_answer_count IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.answer_count') AS BIGINT) IS NOT NULL) THEN TRY_CAST(json_extract_string(v, '$.answer_count') AS BIGINT) END AS answer_count
FROM k
