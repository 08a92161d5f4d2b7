-- Uses: sided_trades, fund_names
SELECT symbol, fund_code, fund,
       (row_number() OVER (PARTITION BY symbol ORDER BY sum(traded) DESC, fund_code))::INTEGER AS fund_rank,
       sum(traded)::BIGINT AS total_shares, count(*) AS n_trades
FROM sided_trades LEFT JOIN fund_names USING (fund_code)
WHERE symbol IS NOT NULL AND fund_code IS NOT NULL
GROUP BY symbol, fund_code, fund
QUALIFY fund_rank <= 3
