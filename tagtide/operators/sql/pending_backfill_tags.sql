-- pending_backfill_tags: the expected rows, stated in DuckDB SQL over views named like the tables.
SELECT p.tag, count(*) AS pages, count(DISTINCT p.run_id) AS runs
FROM api_pages AS p ANTI JOIN backfill_ledger AS b ON p.tag = b.tag
WHERE p.tag IS NOT NULL GROUP BY p.tag
