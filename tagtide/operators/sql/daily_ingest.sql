-- daily_ingest: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH pg AS (
    SELECT * FROM api_pages WHERE tag IS NULL AND CASE WHEN status = 200 AND json_valid(body) THEN coalesce(json_type(body, '$.items') = 'ARRAY', false) ELSE false END
),
it AS (
    SELECT pg.page_id, pg.run_id, pg.tag, pg.page, pg.fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           CAST(r.pos AS INTEGER) AS position,
           json_extract(pg.body, '$.items[*]')[r.pos + 1] AS v, true AS obj
    FROM pg, range(CAST(json_array_length(pg.body, '$.items') AS BIGINT)) AS r(pos)
),
rs AS (SELECT run_id, min(fetched_at AT TIME ZONE 'UTC') AS run_start FROM api_pages WHERE tag IS NULL GROUP BY run_id),
b AS (
    SELECT it.*, rs.run_start FROM it JOIN rs USING (run_id)
),
k AS (SELECT *, CASE WHEN obj THEN json_type(v, '$.question_id') END AS k_question_id, CASE WHEN obj THEN json_type(v, '$.title') END AS k_title, CASE WHEN obj THEN json_type(v, '$.creation_date') END AS k_creation_date, CASE WHEN obj THEN json_type(v, '$.tags') END AS k_tags, CASE WHEN obj THEN json_type(v, '$.score') END AS k_score, CASE WHEN obj THEN json_type(v, '$.answer_count') END AS k_answer_count, CASE WHEN obj AND json_type(v, '$.tags') = 'ARRAY' THEN json_type(v, '$.tags[*]') END AS k_elems FROM b),
r AS (SELECT *, CASE WHEN NOT obj THEN 'malformed'
             WHEN k_question_id IS NULL OR k_title IS NULL OR k_creation_date IS NULL OR k_tags IS NULL
                  OR k_score IS NULL OR k_answer_count IS NULL THEN 'missing_keys'
             WHEN (k_question_id IS NOT NULL AND k_question_id <> 'NULL' AND NOT (k_question_id IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.question_id') AS BIGINT) IS NOT NULL)) OR (k_creation_date IS NOT NULL AND k_creation_date <> 'NULL' AND NOT (k_creation_date IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.creation_date') AS BIGINT) IS NOT NULL)) OR (k_score IS NOT NULL AND k_score <> 'NULL' AND NOT (k_score IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.score') AS BIGINT) IS NOT NULL)) OR (k_answer_count IS NOT NULL AND k_answer_count <> 'NULL' AND NOT (k_answer_count IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.answer_count') AS BIGINT) IS NOT NULL)) OR (k_title IS NOT NULL AND k_title NOT IN ('NULL', 'VARCHAR')) OR (k_tags IS NOT NULL AND k_tags <> 'NULL' AND NOT (k_tags = 'ARRAY' AND len(list_filter(k_elems, lambda x: x NOT IN ('VARCHAR', 'NULL'))) = 0)) THEN 'bad_type'
             WHEN k_question_id = 'NULL' THEN 'null_id'
             WHEN k_creation_date = 'NULL' THEN 'null_date'
             WHEN TRY_CAST(json_extract_string(v, '$.creation_date') AS BIGINT) NOT BETWEEN -62135596800 AND 253402300799 THEN 'bad_date'
             WHEN TRY_CAST(json_extract_string(v, '$.creation_date') AS BIGINT)
                  NOT BETWEEN epoch_us(fetched_at) // 1000000 - 86400 AND epoch_us(fetched_at) // 1000000 THEN 'out_of_window'
        END AS reason FROM k),
j AS (SELECT run_start, run_id, fetched_at, page, position, reason, CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(v, '$.question_id') AS BIGINT) END AS id,
       CASE WHEN reason IS NULL THEN json_extract_string(v, '$.title') END AS title,
       CASE WHEN reason IS NULL THEN make_timestamp(TRY_CAST(json_extract_string(v, '$.creation_date') AS BIGINT) * 1000000) END AS creation_date,
       CASE WHEN reason IS NULL THEN CASE WHEN k_tags = 'NULL' THEN NULL ELSE array_to_string(list_filter(json_extract_string(v, '$.tags[*]'), lambda x: x IS NOT NULL), '|') END END AS tags,
       CASE WHEN reason IS NULL THEN CASE WHEN k_score = 'NULL' THEN NULL ELSE TRY_CAST(json_extract_string(v, '$.score') AS BIGINT) END END AS score,
       CASE WHEN reason IS NULL THEN CASE WHEN k_answer_count = 'NULL' THEN NULL ELSE TRY_CAST(json_extract_string(v, '$.answer_count') AS BIGINT) END END AS answer_count FROM r),
f AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_start, run_id, fetched_at, page, position) AS rn
        FROM j WHERE reason IS NULL
    ) WHERE rn = 1
)
SELECT id, title, creation_date, tags, score, answer_count FROM f
WHERE id NOT IN (SELECT id FROM staging_questions)
