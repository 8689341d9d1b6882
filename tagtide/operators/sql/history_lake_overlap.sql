-- history_lake_overlap: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH h AS (
    SELECT id, creation_date, tags FROM question_history
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
)
SELECT h.id, h.creation_date AT TIME ZONE 'UTC' AS history_creation_date, count(*) AS lake_rows,
       bool_and(l.creation_date = h.creation_date) AS same_creation,
       bool_and(l.tags IS NOT DISTINCT FROM h.tags) AS same_tags
FROM h JOIN lake_questions AS l ON l.id = h.id
GROUP BY h.id, h.creation_date
