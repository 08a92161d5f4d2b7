-- Uses: loaded_trades
SELECT fund_code, transaction_type AS side, count(DISTINCT page) AS n_pages, count(*) AS n_trades,
       min(fetched_at) AS oldest_fetch, max(fetched_at) AS newest_fetch
FROM loaded_trades
GROUP BY ALL
HAVING epoch_us(newest_fetch) - epoch_us(oldest_fetch) > 86400000000
