-- lake_duplicates: the expected rows, stated in DuckDB SQL over views named like the tables.
SELECT id, count(*) AS rows, list_sort(list(DISTINCT source_file)) AS files,
       count(DISTINCT {'t': title, 'c': creation_date, 'g': tags, 's': score, 'a': answer_count}) = 1 AS identical
FROM lake_questions GROUP BY id HAVING count(*) >= 2
