-- exact_distinct_pushers_per_month: exact pushes and distinct pushing accounts per month (DuckDB SQL).
WITH p AS (
    SELECT DISTINCT event_id, repo_name, actor_id, created_at AT TIME ZONE 'UTC' AS created_at
    FROM push_events WHERE type = 'PushEvent'
),
rl AS (
    SELECT DISTINCT repo_name, u.e.name AS langage
    FROM repo_languages, unnest(language) AS u(e)
    WHERE u.e.name IS NOT NULL
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS mois, count(*) AS pushes, count(DISTINCT actor_id) AS pushers
FROM p GROUP BY 1
