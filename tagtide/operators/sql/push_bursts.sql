WITH p AS (
    SELECT DISTINCT event_id, repo_name, created_at AT TIME ZONE 'UTC' AS happened, actor_id, coalesce(commit_count, 0) AS commits
    FROM push_events WHERE type = 'PushEvent'
),
s AS (
    SELECT *, CASE WHEN happened <= lag(happened) OVER w + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS new
    FROM p WINDOW w AS (PARTITION BY repo_name ORDER BY happened, event_id)
),
b AS (
    SELECT *, sum(new) OVER (PARTITION BY repo_name ORDER BY happened, event_id ROWS UNBOUNDED PRECEDING) AS burst FROM s
)
SELECT repo_name, min(happened) AS started_at, max(happened) AS ended_at, count(*) AS pushes, count(DISTINCT actor_id) AS actors,
       CAST(sum(commits) AS BIGINT) AS commits
FROM b GROUP BY repo_name, burst HAVING count(*) >= 2
