-- tag_cooccurrence: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH aq AS (
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM question_history
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM lake_questions
),
s AS (
    SELECT row_number() OVER () AS rid, list_distinct(list_filter(string_split(tags, '|'), lambda x: x <> '')) AS tagset
    FROM aq
),
e AS (SELECT rid, unnest(tagset) AS tag FROM s)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
FROM e AS a JOIN e AS b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2
