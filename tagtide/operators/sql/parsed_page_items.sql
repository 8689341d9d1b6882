-- parsed_page_items: every item of the ok API pages with its JSON text, to compare as parsed JSON (DuckDB SQL).
WITH pg AS (
    SELECT * FROM api_pages
    WHERE CASE WHEN status = 200 AND json_valid(body) THEN coalesce(json_type(body, '$.items') = 'ARRAY', false)
               ELSE false END
)
SELECT pg.page_id, pg.run_id, pg.tag, pg.page, CAST(r.pos AS INTEGER) AS position,
       CAST(json_extract(pg.body, '$.items[*]')[r.pos + 1] AS VARCHAR) AS item
FROM pg, range(CAST(json_array_length(pg.body, '$.items') AS BIGINT)) AS r(pos)
