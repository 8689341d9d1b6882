-- python_share_daily: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH aq AS (
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM question_history
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM lake_questions
),
dv AS (
    SELECT CAST(creation_date AS DATE) AS jour, count(*) AS total FROM aq
    WHERE creation_date >= TIMESTAMP '2017-01-01 00:00:00' GROUP BY 1
),
dp AS (
    SELECT CAST(creation_date AS DATE) AS jour, count(*) AS python
    FROM aq, unnest(string_split(tags, '|')) AS u(tag)
    WHERE tag = 'python' AND creation_date >= TIMESTAMP '2017-01-01 00:00:00' GROUP BY 1
)
SELECT dv.jour, dv.total, coalesce(dp.python, 0) AS python, CAST(coalesce(dp.python, 0) AS DOUBLE) / dv.total AS share
FROM dv LEFT JOIN dp USING (jour)
