-- Uses: sided_trades, fund_names
SELECT fund_code, fund, sum(traded)::BIGINT AS total_shares
FROM sided_trades LEFT JOIN fund_names USING (fund_code)
WHERE fund_code IS NOT NULL
GROUP BY ALL
ORDER BY total_shares DESC, fund_code
LIMIT 20
