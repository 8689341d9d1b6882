-- decline_or_less_asking: the expected rows, stated in DuckDB SQL over views named like the tables.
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
pushes AS (
    SELECT mois, lower(langage) AS langage, nb_push
    FROM (SELECT DISTINCT mois, langage, nb_push FROM push_activity WHERE langage IS NOT NULL AND nb_push IS NOT NULL)
),
years AS (
    SELECT n AS year_after, (DATE '2021-12-01' + to_months(12 * n))::DATE AS begins,
           (DATE '2021-12-01' + to_months(12 * n + 11))::DATE AS last_month
    FROM range(0, 100) AS r(n)
),
asked AS (
    SELECT year_after, langage, sum(nombre_questions) AS n FROM mlc JOIN years ON mois BETWEEN begins AND last_month GROUP BY ALL
),
pushed AS (
    SELECT year_after, langage, sum(nb_push) AS n FROM pushes JOIN years ON mois BETWEEN begins AND last_month GROUP BY ALL
),
sums AS (
    SELECT a.langage, y.year_after, a.n AS questions_before, coalesce(a2.n, 0) AS questions_after,
           p.n AS pushes_before, coalesce(p2.n, 0) AS pushes_after
    FROM asked AS a
    JOIN pushed AS p ON p.langage = a.langage AND p.year_after = 0
    JOIN years AS y ON y.year_after > 0 AND y.last_month < (SELECT max(mois) FROM mlc)
                       AND y.last_month < (SELECT max(mois) FROM pushes)
    LEFT JOIN asked AS a2 ON a2.langage = a.langage AND a2.year_after = y.year_after
    LEFT JOIN pushed AS p2 ON p2.langage = a.langage AND p2.year_after = y.year_after
    WHERE a.year_after = 0 AND a.n > 0 AND p.n > 0
)
SELECT langage, year_after::INTEGER, questions_before::BIGINT, questions_after::BIGINT, pushes_before::BIGINT,
       pushes_after::BIGINT,
       CASE WHEN questions_after < questions_before AND pushes_after < pushes_before THEN 'decline'
            WHEN questions_after < questions_before THEN 'less_asking'
            WHEN pushes_after < pushes_before THEN 'more_asking' ELSE 'growth' END AS verdict
FROM sums
