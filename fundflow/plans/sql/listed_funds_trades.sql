-- The trades that a load takes for the funds on the manager pages, rather than for the stored funds.
-- Uses: fetched_trades, latest_fetches, listed_funds
SELECT *
FROM fetched_trades
WHERE fetch_id IN (SELECT fetch_id FROM latest_fetches)
  AND fund_code IN (SELECT id FROM listed_funds)
  AND page BETWEEN 0 AND 4
