-- stream_push_counts_monthly: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH p AS (SELECT DISTINCT event_id, repo_name, created_at AT TIME ZONE 'UTC' AS created_at FROM push_events
           WHERE type = 'PushEvent')
SELECT CAST(date_trunc('month', created_at) AS DATE) AS mois, repo_name, count(*) AS pushes FROM p GROUP BY 1, 2
