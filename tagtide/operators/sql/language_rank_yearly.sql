-- language_rank_yearly: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH aq AS (
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM question_history
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT id, title, creation_date AT TIME ZONE 'UTC' AS creation_date, tags, score, answer_count
    FROM lake_questions
),
y AS (
    SELECT CAST(year(creation_date) AS INTEGER) AS annee, tag AS langage, count(*) AS nombre_questions
    FROM aq, unnest(string_split(tags, '|')) AS u(tag)
    WHERE tag IN ('python', 'javascript', 'java', 'c#', 'c++', 'c', 'typescript', 'php', 'ruby', 'swift', 'kotlin', 'rust', 'go', 'scala', 'r', 'matlab', 'dart', 'lua', 'haskell', 'elixir', 'clojure', 'erlang', 'julia', 'html', 'css', 'sass', 'less', 'sql', 'plsql', 'tsql', 'perl', 'cobol', 'fortran', 'pascal', 'delphi', 'vba', 'vb.net', 'visual-basic', 'assembly', 'actionscript', 'flash', 'coffeescript', 'objective-c', 'f#', 'groovy', 'smalltalk', 'lisp', 'scheme', 'prolog', 'ada', 'forth', 'bash', 'powershell', 'shell', 'apex', 'abap', 'labview', 'ocaml') AND creation_date IS NOT NULL
    GROUP BY 1, 2
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY annee ORDER BY nombre_questions DESC, langage) AS INTEGER) AS rank
    FROM y
)
SELECT r.annee, r.langage, r.nombre_questions, r.rank, p.rank AS previous_rank,
       CAST(p.rank - r.rank AS INTEGER) AS rank_change
FROM r LEFT JOIN r AS p ON p.langage = r.langage AND p.annee = r.annee - 1
