-- language_bytes_totals: the expected rows, stated in DuckDB SQL over views named like the tables.
SELECT u.e.name AS language, count(DISTINCT repo_name) AS repos, sum(u.e.bytes) AS total_bytes
FROM repo_languages, unnest(language) AS u(e)
WHERE u.e.name IS NOT NULL
GROUP BY 1
