-- all_questions_distinct: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH h AS (
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM question_history WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
),
l AS (
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count,
           row_number() OVER (PARTITION BY id ORDER BY source_file) AS rn
    FROM lake_questions
)
SELECT id, title, creation_date, tags, score, answer_count, 'lake' AS origin FROM l WHERE rn = 1
UNION ALL
SELECT h.*, 'history' AS origin FROM h ANTI JOIN lake_questions AS lq ON h.id = lq.id
