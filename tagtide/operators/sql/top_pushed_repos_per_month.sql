-- top_pushed_repos_per_month: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH p AS (
    SELECT DISTINCT event_id, repo_name, actor_id, created_at AT TIME ZONE 'UTC' AS created_at
    FROM push_events WHERE type = 'PushEvent'
),
rl AS (
    SELECT DISTINCT repo_name, u.e.name AS langage
    FROM repo_languages, unnest(language) AS u(e)
    WHERE u.e.name IS NOT NULL
),
c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS mois, repo_name, count(*) AS pushes FROM p GROUP BY 1, 2),
r AS (SELECT mois, CAST(row_number() OVER (PARTITION BY mois ORDER BY pushes DESC, repo_name) AS INTEGER) AS rank,
             repo_name, pushes FROM c)
SELECT * FROM r WHERE rank <= 10
