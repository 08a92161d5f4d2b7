-- Uses: merge_activity
SELECT fund_code, year, quarter,
       coalesce(sum(share_change) FILTER (transaction_type = 'buy'), 0)::BIGINT AS buy_shares,
       coalesce(sum(share_change) FILTER (transaction_type = 'sell'), 0)::BIGINT AS sell_shares,
       count(*) AS n_trades, bool_or(origin <> 'kept') AS touched
FROM merge_activity
WHERE fund_code IS NOT NULL AND year IS NOT NULL AND quarter BETWEEN 1 AND 4
GROUP BY ALL
