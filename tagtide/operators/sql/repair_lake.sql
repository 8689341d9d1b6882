-- repair_lake: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH best AS (
    SELECT id, title, creation_date, tags, score, answer_count, 'lake' AS origin
    FROM lake_questions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file) = 1
    UNION ALL
    SELECT id, title, creation_date, tags, score, answer_count, 'staging'
    FROM staging_questions WHERE id NOT IN (SELECT id FROM lake_questions)
)
SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date,
       CASE WHEN tags LIKE '{%}' THEN replace(tags[2:-2], ',', '|') ELSE tags END AS tags, score, answer_count,
       date_trunc('month', creation_date AT TIME ZONE 'UTC')::DATE AS date,
       (creation_date AT TIME ZONE 'UTC')::DATE AS day, origin
FROM best
