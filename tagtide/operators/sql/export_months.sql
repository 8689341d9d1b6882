-- export_months: the expected rows, stated in DuckDB SQL over views named like the tables.
SELECT CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS rows,
       count(DISTINCT CAST(creation_date AT TIME ZONE 'UTC' AS DATE)) AS days
FROM staging_questions
WHERE creation_date >= TIMESTAMPTZ '2022-09-01 00:00:00+00' AND creation_date < TIMESTAMPTZ '2026-06-17 00:00:00+00'
GROUP BY 1
