-- Uses: sided_trades
SELECT *
FROM sided_trades
WHERE symbol IS NOT NULL AND fund_code IS NOT NULL AND year IS NOT NULL
  AND share_change > 0 AND quarter BETWEEN 1 AND 4 AND transaction_type IN ('buy', 'sell')
