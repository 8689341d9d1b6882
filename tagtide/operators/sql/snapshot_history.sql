-- snapshot_history: the expected rows, stated in DuckDB SQL over views named like the tables.
SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, answer_count, comment_count,
       favorite_count, score, accepted_answer_id, last_activity_date AT TIME ZONE 'UTC' AS last_activity_date
FROM question_history
WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
