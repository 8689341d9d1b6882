-- focus_languages_before_after: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH aq AS (
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM question_history
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM lake_questions
),
occ AS (
    SELECT CAST(creation_date AS DATE) AS d, tag
    FROM aq, unnest(string_split(tags, '|')) AS u(tag)
    WHERE tag IN ('python', 'javascript', 'java', 'c#', 'r', 'scala', 'rust')
),
langs AS (SELECT unnest(['python', 'javascript', 'java', 'c#', 'r', 'scala', 'rust']) AS langage)
SELECT langs.langage,
       count(occ.d) FILTER (WHERE occ.d BETWEEN DATE '2022-11-30' - INTERVAL 365 DAY AND DATE '2022-11-30' - INTERVAL 1 DAY) AS before,
       count(occ.d) FILTER (WHERE occ.d BETWEEN DATE '2022-11-30' AND DATE '2022-11-30' + INTERVAL 364 DAY) AS after,
       CASE WHEN before = 0 THEN NULL ELSE CAST(after AS DOUBLE) / before END AS ratio
FROM langs LEFT JOIN occ ON occ.tag = langs.langage
GROUP BY langs.langage
