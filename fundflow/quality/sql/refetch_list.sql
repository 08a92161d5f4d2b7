-- Uses: page_requests, latest_fetches
WITH tried AS (
    SELECT fund_code, side, page, count(DISTINCT fetch_id) AS n_fetches,
           last(status ORDER BY fetched_at, fetch_id) AS last_status, max(fetched_at) AS last_fetched_at
    FROM activity_pages
    GROUP BY ALL
)
SELECT fund_code, side, page,
       CASE WHEN n_fetches IS NULL THEN 'never_fetched' WHEN fetch_id IS NULL THEN 'http_status' ELSE 'no_body' END
           AS reason,
       coalesce(n_fetches, 0) AS n_fetches, last_status, last_fetched_at
FROM page_requests
LEFT JOIN tried USING (fund_code, side, page)
LEFT JOIN latest_fetches USING (fund_code, side, page)
WHERE html IS NULL
