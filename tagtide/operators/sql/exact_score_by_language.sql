-- exact_score_by_language: every non-NULL score of a row carrying each language, once per row (DuckDB SQL).
WITH aq AS (
    SELECT score, tags FROM question_history WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT score, tags FROM lake_questions
)
SELECT tag AS langage, list(score) AS scores
FROM aq, unnest(list_distinct(string_split(tags, '|'))) AS u(tag)
WHERE score IS NOT NULL AND tag IN ('python', 'javascript', 'java', 'c#', 'c++', 'c', 'typescript', 'php',
  'ruby', 'swift', 'kotlin', 'rust', 'go', 'scala', 'r', 'matlab', 'dart', 'lua', 'haskell', 'elixir', 'clojure',
  'erlang', 'julia', 'html', 'css', 'sass', 'less', 'sql', 'plsql', 'tsql', 'perl', 'cobol', 'fortran', 'pascal',
  'delphi', 'vba', 'vb.net', 'visual-basic', 'assembly', 'actionscript', 'flash', 'coffeescript', 'objective-c',
  'f#', 'groovy', 'smalltalk', 'lisp', 'scheme', 'prolog', 'ada', 'forth', 'bash', 'powershell', 'shell', 'apex',
  'abap', 'labview', 'ocaml')
GROUP BY 1
