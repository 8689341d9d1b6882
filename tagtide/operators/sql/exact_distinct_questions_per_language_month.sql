-- exact_distinct_questions_per_language_month: exact distinct ids per UTC month and carried language (DuckDB SQL).
WITH aq AS (
    SELECT id, creation_date AT TIME ZONE 'UTC' AS creation_date, tags FROM question_history
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT id, creation_date AT TIME ZONE 'UTC', tags FROM lake_questions
)
SELECT CAST(date_trunc('month', creation_date) AS DATE) AS mois, tag AS langage, count(DISTINCT id) AS distinct_questions
FROM aq, unnest(list_distinct(string_split(tags, '|'))) AS u(tag)
WHERE creation_date IS NOT NULL AND tag IN ('python', 'javascript', 'java', 'c#', 'c++', 'c', 'typescript', 'php',
  'ruby', 'swift', 'kotlin', 'rust', 'go', 'scala', 'r', 'matlab', 'dart', 'lua', 'haskell', 'elixir', 'clojure',
  'erlang', 'julia', 'html', 'css', 'sass', 'less', 'sql', 'plsql', 'tsql', 'perl', 'cobol', 'fortran', 'pascal',
  'delphi', 'vba', 'vb.net', 'visual-basic', 'assembly', 'actionscript', 'flash', 'coffeescript', 'objective-c',
  'f#', 'groovy', 'smalltalk', 'lisp', 'scheme', 'prolog', 'ada', 'forth', 'bash', 'powershell', 'shell', 'apex',
  'abap', 'labview', 'ocaml')
GROUP BY 1, 2
