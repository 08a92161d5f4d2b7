-- Uses: constituent_rows
SELECT list_name, page, row_pos, header, cells
FROM constituent_rows
WHERE fetch_id IN (
    SELECT last(fetch_id ORDER BY fetched_at, fetch_id) FROM index_pages WHERE status = 200 GROUP BY list_name, page
)
