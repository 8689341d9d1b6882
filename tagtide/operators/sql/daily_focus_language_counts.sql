-- daily_focus_language_counts: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH aq AS (
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM question_history
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM lake_questions
)
SELECT CAST(creation_date AS DATE) AS jour, tag AS langage, count(*) AS nombre_questions
FROM aq, unnest(string_split(tags, '|')) AS u(tag)
WHERE tag IN ('python', 'javascript', 'java', 'c#', 'r', 'scala', 'rust') AND creation_date >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2 ORDER BY 1
