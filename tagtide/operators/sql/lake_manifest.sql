-- lake_manifest: the expected rows, stated in DuckDB SQL over views named like the tables.
SELECT date, count(DISTINCT source_file) AS files, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT CAST(creation_date AT TIME ZONE 'UTC' AS DATE)) AS days, count(*) - count(DISTINCT id) AS extra_copies
FROM lake_questions GROUP BY date
