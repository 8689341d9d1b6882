-- questions_tagged_between: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH aq AS (
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM question_history
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM lake_questions
)
SELECT * FROM aq
WHERE creation_date BETWEEN TIMESTAMP '2022-09-25 05:56:32' AND TIMESTAMP '2026-06-17 08:55:10'
  AND list_has_any(string_split(tags, '|'), ['python', 'javascript', 'java', 'c#', 'c++', 'c', 'typescript', 'php', 'ruby', 'swift', 'kotlin', 'rust', 'go', 'scala', 'r', 'matlab', 'dart', 'lua', 'haskell', 'elixir', 'clojure', 'erlang', 'julia', 'html', 'css', 'sass', 'less', 'sql', 'plsql', 'tsql', 'perl', 'cobol', 'fortran', 'pascal', 'delphi', 'vba', 'vb.net', 'visual-basic', 'assembly', 'actionscript', 'flash', 'coffeescript', 'objective-c', 'f#', 'groovy', 'smalltalk', 'lisp', 'scheme', 'prolog', 'ada', 'forth', 'bash', 'powershell', 'shell', 'apex', 'abap', 'labview', 'ocaml'])
