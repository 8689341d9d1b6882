-- exact_tag_occurrences: occurrences of every non-empty tag element over all questions (DuckDB SQL).
WITH aq AS (
    SELECT tags FROM question_history WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT tags FROM lake_questions
)
SELECT tag, count(*) AS occurrences FROM aq, unnest(string_split(tags, '|')) AS u(tag)
WHERE tag <> '' GROUP BY tag
