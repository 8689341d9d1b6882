-- rising_tags: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH aq AS (
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM question_history
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM lake_questions
),
m AS (SELECT CAST(date_trunc('month', creation_date) AS DATE) AS m, tags FROM aq WHERE creation_date IS NOT NULL),
newest AS (SELECT max(CAST(creation_date AS DATE)) AS d FROM aq),
last AS (SELECT date_trunc('month', d + INTERVAL 1 DAY) - INTERVAL 1 MONTH AS mx FROM newest),
t AS (
    SELECT m.m, tag FROM m, unnest(string_split(tags, '|')) AS u(tag)
    WHERE tag <> '' AND m.m <= (SELECT mx FROM last) AND m.m >= (SELECT mx FROM last) - INTERVAL 23 MONTH
),
g AS (
    SELECT tag, count_if(m >= (SELECT mx FROM last) - INTERVAL 11 MONTH) AS recent,
           count_if(m < (SELECT mx FROM last) - INTERVAL 11 MONTH) AS prior
    FROM t GROUP BY tag
),
r AS (
    SELECT CAST(row_number() OVER (ORDER BY CAST(recent AS DOUBLE) / prior DESC, tag) AS INTEGER) AS rank,
           tag, prior, recent, CAST(recent AS DOUBLE) / prior AS growth
    FROM g WHERE prior >= 10
)
SELECT * FROM r WHERE rank <= 20
