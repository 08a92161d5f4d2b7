WITH fetches AS (
    SELECT 'manager_pages' AS source, [url] AS page_key, * FROM manager_pages
    UNION ALL BY NAME SELECT 'index_pages' AS source, [list_name] AS page_key, * FROM index_pages
    UNION ALL BY NAME SELECT 'activity_pages' AS source, [fund_code, side] AS page_key, * FROM activity_pages
)
SELECT source, url, fetch_id, fetched_at, status, if(status = 200, length(html), NULL) AS n_chars,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'http_status' WHEN html IS NULL THEN 'no_body' END AS fault
FROM fetches
QUALIFY row_number() OVER (
    PARTITION BY source, page_key, page ORDER BY status IS DISTINCT FROM 200, fetched_at DESC, fetch_id DESC
) = 1
