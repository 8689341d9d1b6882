-- staging_lake_reconciliation: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH s AS (
    SELECT DISTINCT id, CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS day FROM staging_questions
    WHERE creation_date IS NOT NULL
),
l AS (
    SELECT DISTINCT id, CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS day FROM lake_questions
    WHERE creation_date IS NOT NULL
),
days AS (SELECT day FROM s UNION SELECT day FROM l)
SELECT days.day,
       (SELECT count(*) FROM s WHERE s.day = days.day) AS staging_ids,
       (SELECT count(*) FROM l WHERE l.day = days.day) AS lake_ids,
       (SELECT count(*) FROM s WHERE s.day = days.day AND s.id NOT IN (SELECT id FROM lake_questions)) AS missing_in_lake,
       (SELECT count(*) FROM l WHERE l.day = days.day AND l.id NOT IN (SELECT id FROM staging_questions)) AS extra_in_lake
FROM days
