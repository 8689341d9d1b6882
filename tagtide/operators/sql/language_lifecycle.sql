-- language_lifecycle: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH aq AS (
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM question_history
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM lake_questions
),
mlc AS (
    SELECT CAST(date_trunc('month', creation_date) AS TIMESTAMP) AS mois, tag AS langage,
           count(*) AS nombre_questions
    FROM aq, unnest(string_split(tags, '|')) AS u(tag)
    WHERE tag IN ('python', 'javascript', 'java', 'c#', 'c++', 'c', 'typescript', 'php', 'ruby', 'swift', 'kotlin', 'rust', 'go', 'scala', 'r', 'matlab', 'dart', 'lua', 'haskell', 'elixir', 'clojure', 'erlang', 'julia', 'html', 'css', 'sass', 'less', 'sql', 'plsql', 'tsql', 'perl', 'cobol', 'fortran', 'pascal', 'delphi', 'vba', 'vb.net', 'visual-basic', 'assembly', 'actionscript', 'flash', 'coffeescript', 'objective-c', 'f#', 'groovy', 'smalltalk', 'lisp', 'scheme', 'prolog', 'ada', 'forth', 'bash', 'powershell', 'shell', 'apex', 'abap', 'labview', 'ocaml')
    GROUP BY 1, 2
),
m AS (SELECT * FROM mlc WHERE mois IS NOT NULL),
latest AS (SELECT max(mois) AS mx FROM m)
SELECT langage, min(mois) AS first_month, max(mois) AS last_month,
       first(mois ORDER BY nombre_questions DESC, mois ASC) AS peak_month,
       max(nombre_questions) AS peak_count, sum(nombre_questions) AS total,
       sum(CASE WHEN mois >= (SELECT mx FROM latest) - INTERVAL 11 MONTH THEN nombre_questions ELSE 0 END) AS last12
FROM m GROUP BY langage
