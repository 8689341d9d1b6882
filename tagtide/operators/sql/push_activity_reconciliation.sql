-- push_activity_reconciliation: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH p AS (
    SELECT DISTINCT event_id, repo_name, actor_id, created_at AT TIME ZONE 'UTC' AS created_at
    FROM push_events WHERE type = 'PushEvent'
),
rl AS (
    SELECT DISTINCT repo_name, u.e.name AS langage
    FROM repo_languages, unnest(language) AS u(e)
    WHERE u.e.name IS NOT NULL
),
mpl AS (
    SELECT CAST(date_trunc('month', p.created_at) AS DATE) AS mois, rl.langage, count(*) AS nb_push
    FROM p JOIN rl USING (repo_name)
    GROUP BY 1, 2
),
h AS (SELECT mois, lower(langage) AS langage, sum(nb_push) AS hand_push FROM push_activity
      WHERE langage IS NOT NULL GROUP BY 1, 2),
b AS (SELECT mois, lower(langage) AS langage, sum(nb_push) AS built_push FROM mpl
      WHERE langage IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(h.mois, b.mois) AS mois, coalesce(h.langage, b.langage) AS langage, h.hand_push, b.built_push,
       b.built_push - h.hand_push AS difference
FROM h FULL OUTER JOIN b ON h.mois = b.mois AND h.langage = b.langage
