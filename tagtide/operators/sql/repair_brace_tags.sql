-- repair_brace_tags: the expected rows, stated in DuckDB SQL over views named like the tables.
SELECT id, tags, replace(substr(tags, 2, length(tags) - 2), ',', '|') AS repaired
FROM staging_questions
WHERE starts_with(tags, '{') AND ends_with(tags, '}')
