-- Uses: fetched_trades, latest_fetches
SELECT fund_code, transaction_type AS side, count(*) FILTER (page <= 4) AS n_within,
       count(*) FILTER (page > 4) AS n_beyond,
       coalesce(sum(share_change) FILTER (page > 4), 0)::BIGINT AS shares_beyond, max(page) AS last_page
FROM fetched_trades
WHERE page >= 0 AND fetch_id IN (SELECT fetch_id FROM latest_fetches)
GROUP BY ALL
HAVING max(page) >= 4
