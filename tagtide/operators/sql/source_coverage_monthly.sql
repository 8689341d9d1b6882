-- source_coverage_monthly: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH aq AS (
    SELECT creation_date AT TIME ZONE 'UTC' AS creation_date, tags, 'history' AS origin
    FROM question_history WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT creation_date AT TIME ZONE 'UTC', tags, 'lake' FROM lake_questions
)
SELECT CAST(date_trunc('month', creation_date) AS DATE) AS mois,
       count_if(origin = 'history') AS history_rows, count_if(origin = 'lake') AS lake_rows,
       count_if(tags IS NULL OR tags = '') AS untagged_rows,
       count_if(NOT coalesce(list_has_any(string_split(tags, '|'), ['python', 'javascript', 'java', 'c#', 'c++', 'c', 'typescript', 'php', 'ruby', 'swift', 'kotlin', 'rust', 'go', 'scala', 'r', 'matlab', 'dart', 'lua', 'haskell', 'elixir', 'clojure', 'erlang', 'julia', 'html', 'css', 'sass', 'less', 'sql', 'plsql', 'tsql', 'perl', 'cobol', 'fortran', 'pascal', 'delphi', 'vba', 'vb.net', 'visual-basic', 'assembly', 'actionscript', 'flash', 'coffeescript', 'objective-c', 'f#', 'groovy', 'smalltalk', 'lisp', 'scheme', 'prolog', 'ada', 'forth', 'bash', 'powershell', 'shell', 'apex', 'abap', 'labview', 'ocaml']), false)) AS no_language_rows
FROM aq WHERE creation_date IS NOT NULL
GROUP BY 1
