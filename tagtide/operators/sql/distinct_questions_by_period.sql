WITH q AS (
    SELECT id, creation_date, tags FROM question_history
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
    UNION ALL
    SELECT id, creation_date, tags FROM lake_questions
),
carried AS (
    SELECT DISTINCT id, CAST(date_trunc('month', creation_date) AS DATE) AS m, tag
    FROM (SELECT id, creation_date, unnest(string_split(tags, '|')) AS tag FROM q WHERE creation_date IS NOT NULL)
    WHERE tag IN (
        'python', 'javascript', 'java', 'c#', 'c++', 'c', 'typescript', 'php', 'ruby', 'swift', 'kotlin', 'rust', 'go',
        'scala', 'r', 'matlab', 'dart', 'lua', 'haskell', 'elixir', 'clojure', 'erlang', 'julia', 'html', 'css', 'sass',
        'less', 'sql', 'plsql', 'tsql', 'perl', 'cobol', 'fortran', 'pascal', 'delphi', 'vba', 'vb.net', 'visual-basic',
        'assembly', 'actionscript', 'flash', 'coffeescript', 'objective-c', 'f#', 'groovy', 'smalltalk', 'lisp', 'scheme',
        'prolog', 'ada', 'forth', 'bash', 'powershell', 'shell', 'apex', 'abap', 'labview', 'ocaml')
),
months AS (
    SELECT CAST(unnest(generate_series((SELECT min(m) FROM carried), (SELECT max(m) FROM carried), INTERVAL 1 MONTH)) AS DATE)
        AS mois
)
SELECT s.langages, months.mois, count(DISTINCT carried.id) AS questions
FROM months
CROSS JOIN (VALUES ('focus'), ('all')) AS s(langages)
LEFT JOIN carried ON carried.m <= months.mois AND carried.m > months.mois - INTERVAL 12 MONTH
    AND (s.langages = 'all' OR carried.tag IN ('python', 'javascript', 'java', 'c#', 'r', 'scala', 'rust'))
GROUP BY ALL
