-- The latest successful fetch of every activity page.
SELECT fund_code, side, page, fetch_id, html
FROM activity_pages
WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY fund_code, side, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
