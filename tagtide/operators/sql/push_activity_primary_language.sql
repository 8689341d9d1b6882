-- push_activity_primary_language: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH p AS (
    SELECT DISTINCT event_id, repo_name, actor_id, created_at AT TIME ZONE 'UTC' AS created_at
    FROM push_events WHERE type = 'PushEvent'
),
rl AS (
    SELECT DISTINCT repo_name, u.e.name AS langage
    FROM repo_languages, unnest(language) AS u(e)
    WHERE u.e.name IS NOT NULL
),
prim AS (
    SELECT repo_name, first(u.e.name ORDER BY u.e.bytes DESC NULLS LAST, u.e.name) AS langage
    FROM repo_languages, unnest(language) AS u(e)
    WHERE u.e.name IS NOT NULL
    GROUP BY repo_name
)
SELECT CAST(date_trunc('month', p.created_at) AS DATE) AS mois, prim.langage, count(*) AS nb_push
FROM p JOIN prim USING (repo_name) GROUP BY 1, 2
