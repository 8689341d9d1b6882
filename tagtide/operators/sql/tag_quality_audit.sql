-- tag_quality_audit: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH s AS (
    SELECT 'history' AS source, count_if(tags IS NULL) AS null_tags,
           count_if(tags = '') AS empty_tags,
           count_if(starts_with(tags, '{') AND ends_with(tags, '}')) AS brace,
           count_if(tags <> '' AND list_contains(string_split(tags, '|'), '')) AS empty_element,
           count_if(list_bool_or(list_transform(string_split(tags, '|'), lambda x: regexp_matches(x, '^\s|\s$')))) AS padded_element,
           count_if(regexp_matches(tags, '\p{Lu}')) AS upper_case,
           count_if(len(list_distinct(string_split(tags, '|'))) < len(string_split(tags, '|'))) AS repeated_element FROM question_history
    UNION ALL
    SELECT 'staging', count_if(tags IS NULL) AS null_tags,
           count_if(tags = '') AS empty_tags,
           count_if(starts_with(tags, '{') AND ends_with(tags, '}')) AS brace,
           count_if(tags <> '' AND list_contains(string_split(tags, '|'), '')) AS empty_element,
           count_if(list_bool_or(list_transform(string_split(tags, '|'), lambda x: regexp_matches(x, '^\s|\s$')))) AS padded_element,
           count_if(regexp_matches(tags, '\p{Lu}')) AS upper_case,
           count_if(len(list_distinct(string_split(tags, '|'))) < len(string_split(tags, '|'))) AS repeated_element FROM staging_questions
    UNION ALL
    SELECT 'lake', count_if(tags IS NULL) AS null_tags,
           count_if(tags = '') AS empty_tags,
           count_if(starts_with(tags, '{') AND ends_with(tags, '}')) AS brace,
           count_if(tags <> '' AND list_contains(string_split(tags, '|'), '')) AS empty_element,
           count_if(list_bool_or(list_transform(string_split(tags, '|'), lambda x: regexp_matches(x, '^\s|\s$')))) AS padded_element,
           count_if(regexp_matches(tags, '\p{Lu}')) AS upper_case,
           count_if(len(list_distinct(string_split(tags, '|'))) < len(string_split(tags, '|'))) AS repeated_element FROM lake_questions
)
UNPIVOT s ON null_tags, empty_tags, brace, empty_element, padded_element, upper_case, repeated_element
INTO NAME issue VALUE rows
