-- Uses: sided_trades
SELECT *, (sum(net_shares) OVER (PARTITION BY fund_code, symbol ORDER BY year))::BIGINT AS cumulative_net_shares
FROM (
    SELECT fund_code, symbol, year, sum(bought - sold)::BIGINT AS net_shares, count(*) AS n_trades
    FROM sided_trades
    WHERE fund_code IS NOT NULL AND symbol IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
