-- tag_first_seen: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH aq AS (
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM question_history
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM lake_questions
),
t AS (
    SELECT id, creation_date, tag
    FROM aq, unnest(list_distinct(list_filter(string_split(tags, '|'), lambda x: x <> ''))) AS u(tag)
    WHERE creation_date IS NOT NULL
)
SELECT tag, min(creation_date) AS first_seen, first(id ORDER BY creation_date, id) AS first_id, count(*) AS questions
FROM t GROUP BY tag
