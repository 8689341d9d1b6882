-- page_fetch_audit: the expected rows, stated in DuckDB SQL over views named like the tables.
WITH p AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN coalesce(json_type(body, '$.items') = 'ARRAY', false) ELSE false END AS ok FROM api_pages
),
q AS (
    SELECT *,
           CASE WHEN ok THEN json_array_length(body, '$.items') END AS n_items,
           CASE WHEN ok AND json_type(body, '$.has_more') = 'BOOLEAN' THEN CAST(json_extract(body, '$.has_more') AS BOOLEAN) END AS has_more,
           CASE WHEN ok AND json_type(body, '$.quota_remaining') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(body, '$.quota_remaining') AS BIGINT) END AS quota
    FROM p
)
SELECT run_id, tag, count(*) AS pages, count_if(ok) AS ok_pages, count_if(status <> 200) AS error_pages,
       count_if(status = 200 AND NOT ok) AS malformed_pages, coalesce(sum(n_items), 0) AS items,
       max(page) AS last_page, first(has_more ORDER BY page DESC) FILTER (WHERE ok) AS last_has_more,
       min(quota) AS min_quota
FROM q GROUP BY run_id, tag
