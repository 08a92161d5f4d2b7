-- Uses: valid_trades, symbol_industries
SELECT coalesce(known_industry, 'Unknown') AS industry, year, quarter, sum(bought - sold)::BIGINT AS net_shares,
       count(*) AS n_trades, count(DISTINCT fund_code) FILTER (transaction_type = 'buy') AS n_buyers,
       count(DISTINCT fund_code) FILTER (transaction_type = 'sell') AS n_sellers
FROM valid_trades LEFT JOIN symbol_industries USING (symbol)
GROUP BY ALL
