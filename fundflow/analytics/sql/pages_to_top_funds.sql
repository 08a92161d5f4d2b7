-- Uses: listed_funds, load_companies, listed_funds_trades
WITH by_industry AS (
    SELECT fund_code, coalesce(industry, 'Unknown') AS industry, sum(share_change) AS shares, count(*) AS n
    FROM listed_funds_trades LEFT JOIN load_companies USING (symbol)
    GROUP BY ALL
)
SELECT fund_code, (SELECT min(fund) FROM listed_funds WHERE id = fund_code) AS fund,
       sum(shares)::BIGINT AS total_shares, sum(n)::BIGINT AS n_trades,
       first(industry ORDER BY shares DESC, industry) AS top_industry, max(shares)::BIGINT AS top_industry_shares
FROM by_industry
GROUP BY fund_code
ORDER BY total_shares DESC, fund_code
LIMIT 20
