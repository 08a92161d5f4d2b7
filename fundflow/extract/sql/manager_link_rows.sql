-- Uses: directory_rows
SELECT url, row_pos, label, code, portfolio_value, n_stocks
FROM directory_rows
WHERE fetch_id IN (
    SELECT last(fetch_id ORDER BY fetched_at, fetch_id) FROM manager_pages WHERE status = 200 GROUP BY url
)
