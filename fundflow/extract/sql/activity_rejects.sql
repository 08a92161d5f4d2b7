-- Uses: page_requests, latest_fetches, page_sections
WITH chosen AS (SELECT * FROM latest_fetches JOIN page_requests USING (fund_code, side, page))
SELECT fund_code, side, page, 0 AS section_pos, last(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id,
       'http_status' AS reason
FROM activity_pages JOIN page_requests USING (fund_code, side, page)
GROUP BY fund_code, side, page
HAVING count(*) FILTER (status = 200) = 0
UNION ALL
SELECT fund_code, side, page, 0, fetch_id, 'no_body' FROM chosen WHERE html IS NULL
UNION ALL
SELECT fund_code, side, page, section_pos, fetch_id, if(section_pos = first_bad, fault, 'after_bad_section')
FROM page_sections
WHERE section_pos >= first_bad AND fetch_id IN (SELECT fetch_id FROM chosen)
