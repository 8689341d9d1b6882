-- backfill_tags: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH work AS (
    SELECT * FROM api_pages WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM backfill_ledger)
),
p AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN coalesce(json_type(body, '$.items') = 'ARRAY', false) ELSE false END AS ok,
           CASE WHEN CASE WHEN status = 200 AND json_valid(body) THEN coalesce(json_type(body, '$.items') = 'ARRAY', false) ELSE false END AND json_type(body, '$.has_more') = 'BOOLEAN'
                THEN CAST(json_extract(body, '$.has_more') AS BOOLEAN) END AS has_more
    FROM work
),
pg AS (
    SELECT * FROM api_pages WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM backfill_ledger) AND CASE WHEN status = 200 AND json_valid(body) THEN coalesce(json_type(body, '$.items') = 'ARRAY', false) ELSE false END
),
it AS (
    SELECT pg.page_id, pg.run_id, pg.tag, pg.page, pg.fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           CAST(r.pos AS INTEGER) AS position,
           json_extract(pg.body, '$.items[*]')[r.pos + 1] AS v, true AS obj
    FROM pg, range(CAST(json_array_length(pg.body, '$.items') AS BIGINT)) AS r(pos)
),
k AS (SELECT *, CASE WHEN obj THEN json_type(v, '$.question_id') END AS k_question_id, CASE WHEN obj THEN json_type(v, '$.title') END AS k_title, CASE WHEN obj THEN json_type(v, '$.creation_date') END AS k_creation_date, CASE WHEN obj THEN json_type(v, '$.tags') END AS k_tags, CASE WHEN obj THEN json_type(v, '$.score') END AS k_score, CASE WHEN obj THEN json_type(v, '$.answer_count') END AS k_answer_count, CASE WHEN obj AND json_type(v, '$.tags') = 'ARRAY' THEN json_type(v, '$.tags[*]') END AS k_elems FROM it),
r AS (SELECT *, CASE WHEN (k_question_id IS NOT NULL AND k_question_id <> 'NULL' AND NOT (k_question_id IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.question_id') AS BIGINT) IS NOT NULL)) OR (k_creation_date IS NOT NULL AND k_creation_date <> 'NULL' AND NOT (k_creation_date IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.creation_date') AS BIGINT) IS NOT NULL)) OR (k_score IS NOT NULL AND k_score <> 'NULL' AND NOT (k_score IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.score') AS BIGINT) IS NOT NULL)) OR (k_answer_count IS NOT NULL AND k_answer_count <> 'NULL' AND NOT (k_answer_count IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.answer_count') AS BIGINT) IS NOT NULL)) OR (k_title IS NOT NULL AND k_title NOT IN ('NULL', 'VARCHAR')) OR (k_tags IS NOT NULL AND k_tags <> 'NULL' AND NOT (k_tags = 'ARRAY' AND len(list_filter(k_elems, lambda x: x NOT IN ('VARCHAR', 'NULL'))) = 0)) THEN 'bad_type'
             WHEN coalesce(k_question_id, 'NULL') = 'NULL' THEN 'null_id'
             WHEN coalesce(k_creation_date, 'NULL') = 'NULL' THEN 'null_date'
             WHEN k_tags = 'NULL' THEN 'null_tags'
             WHEN k_tags = 'ARRAY' AND list_contains(k_elems, 'NULL') THEN 'null_tag'
             WHEN TRY_CAST(json_extract_string(v, '$.creation_date') AS BIGINT) NOT BETWEEN -62135596800 AND 253402300799 THEN 'bad_date'
             WHEN make_timestamp(TRY_CAST(json_extract_string(v, '$.creation_date') AS BIGINT) * 1000000) < TIMESTAMP '2022-09-25 05:56:32' OR make_timestamp(TRY_CAST(json_extract_string(v, '$.creation_date') AS BIGINT) * 1000000) > TIMESTAMP '2026-06-17 08:55:10' THEN 'out_of_range'
        END AS reason FROM k),
acc AS (SELECT tag, count(*) AS accepted FROM r WHERE reason IS NULL GROUP BY tag),
ends AS (SELECT run_id, tag, min(page) FILTER (WHERE ok AND NOT coalesce(has_more, false)) AS n FROM p GROUP BY run_id, tag),
fin AS (
    SELECT DISTINCT e.tag FROM ends AS e
    WHERE e.n IS NOT NULL
      AND (SELECT count(DISTINCT page) FROM p WHERE p.run_id = e.run_id AND p.tag = e.tag AND p.ok AND p.page <= e.n) = e.n
)
SELECT p.tag, count(*) AS pages, count_if(p.ok) AS ok_pages, coalesce(any_value(acc.accepted), 0) AS accepted,
       bool_or(fin.tag IS NOT NULL) AS finished
FROM p LEFT JOIN acc USING (tag) LEFT JOIN fin USING (tag)
GROUP BY p.tag
