-- Uses: sided_trades, symbol_industries
SELECT *, total_shares / nullif(sum(total_shares) OVER (PARTITION BY fund_code), 0) AS fund_fraction,
       (row_number() OVER (PARTITION BY fund_code ORDER BY total_shares DESC, industry))::INTEGER AS industry_rank
FROM (
    SELECT fund_code, coalesce(known_industry, 'Unknown') AS industry, sum(traded)::BIGINT AS total_shares,
           count(*) AS n_trades
    FROM sided_trades LEFT JOIN symbol_industries USING (symbol)
    WHERE fund_code IS NOT NULL
    GROUP BY ALL
)
