-- Uses: stock_votes, symbol_industries
SELECT year, quarter, symbol, if(n_buyers > n_sellers, 'buy', 'sell') AS direction,
       (row_number() OVER (
           PARTITION BY year, quarter, n_buyers > n_sellers ORDER BY abs(n_buyers - n_sellers) DESC, symbol
       ))::INTEGER AS pick_rank,
       n_buyers, n_sellers, coalesce(known_industry, 'Unknown') AS industry
FROM stock_votes LEFT JOIN symbol_industries USING (symbol)
WHERE n_buyers <> n_sellers
QUALIFY pick_rank <= 10
