-- Uses: valid_trades
WITH ranked AS (
    SELECT period, year, quarter, fund_code, sum(traded)::BIGINT AS total_shares,
           rank() OVER (PARTITION BY period ORDER BY sum(traded) DESC) AS fund_rank
    FROM valid_trades
    GROUP BY period, year, quarter, fund_code
)
SELECT this.* EXCLUDE (period), earlier.fund_rank AS previous_rank,
       earlier.fund_rank - this.fund_rank AS places_gained
FROM ranked AS this
LEFT JOIN ranked AS earlier ON earlier.fund_code = this.fund_code AND earlier.period = this.period - 1
