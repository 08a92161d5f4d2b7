-- The sections on the pages that an activity load reads.
-- Uses: page_sections, latest_fetches, page_requests
SELECT *, first_bad IS NULL OR section_pos < first_bad AS is_loaded
FROM page_sections
WHERE fetch_id IN (SELECT fetch_id FROM latest_fetches JOIN page_requests USING (fund_code, side, page))
