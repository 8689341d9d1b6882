-- stream_dedup_push_events: the expected rows, stated in DuckDB SQL over views named like the tables.
SELECT DISTINCT event_id, type, repo_name, actor_id, created_at AT TIME ZONE 'UTC' AS created_at, commit_count
FROM push_events
