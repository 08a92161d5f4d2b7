-- The trades that an activity load takes, with where each came from.
-- Uses: fetched_trades, latest_fetches, page_requests
SELECT *
FROM fetched_trades
WHERE fetch_id IN (SELECT fetch_id FROM latest_fetches JOIN page_requests USING (fund_code, side, page))
