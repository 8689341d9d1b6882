-- export_day: the expected rows, stated in DuckDB SQL over views named like the tables.
SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count,
       CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS date,
       CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS day
FROM staging_questions
WHERE CAST(creation_date AT TIME ZONE 'UTC' AS DATE) = DATE '2026-07-21'
