-- Uses: sided_trades
WITH quarters AS (
    SELECT period, year, quarter, sum(bought)::BIGINT AS buy_shares, sum(sold)::BIGINT AS sell_shares,
           sum(bought - sold)::BIGINT AS net_shares, count(*) AS n_trades,
           count(DISTINCT fund_code) AS active_funds
    FROM sided_trades
    WHERE year IS NOT NULL AND quarter BETWEEN 1 AND 4
    GROUP BY ALL
)
SELECT this.* EXCLUDE (period), this.net_shares - coalesce(earlier.net_shares, 0) AS net_change
FROM quarters AS this LEFT JOIN quarters AS earlier ON earlier.period = this.period - 1
