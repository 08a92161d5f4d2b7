-- Uses: fund_quarterly_activity, fund_names
SELECT year, quarter, fund_code, fund,
       (row_number() OVER (PARTITION BY year, quarter ORDER BY total_shares DESC, fund_code))::INTEGER AS fund_rank,
       total_shares, n_trades
FROM fund_quarterly_activity LEFT JOIN fund_names USING (fund_code)
WHERE fund_code IS NOT NULL AND year IS NOT NULL AND quarter BETWEEN 1 AND 4
QUALIFY fund_rank <= 20
