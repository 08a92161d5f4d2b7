-- Uses: sided_trades, symbol_industries
SELECT coalesce(known_industry, 'Unknown') AS industry, year, quarter, sum(bought)::BIGINT AS buy_shares,
       sum(sold)::BIGINT AS sell_shares, sum(bought - sold)::BIGINT AS net_shares, count(*) AS n_trades
FROM sided_trades LEFT JOIN symbol_industries USING (symbol)
WHERE year IS NOT NULL AND quarter BETWEEN 1 AND 4
GROUP BY ALL
