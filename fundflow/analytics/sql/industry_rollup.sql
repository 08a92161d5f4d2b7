-- Uses: valid_trades, preferred_companies
SELECT ['sub_industry', 'industry', 'market'][1 + grouping(industry) + grouping(sub_industry)] AS level,
       industry, sub_industry, year, sum(bought)::BIGINT AS buy_shares, sum(sold)::BIGINT AS sell_shares,
       count(*) AS n_trades, count(DISTINCT fund_code) AS n_funds, count(DISTINCT symbol) AS n_symbols
FROM (
    SELECT valid_trades.*, coalesce(industry, 'Unknown') AS industry,
           coalesce(sub_industry, 'Unknown') AS sub_industry
    FROM valid_trades LEFT JOIN preferred_companies USING (symbol)
)
GROUP BY ROLLUP (industry, sub_industry), ROLLUP (year)
HAVING count(*) > 0
