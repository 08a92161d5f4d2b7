-- Uses: valid_trades
WITH buys AS (
    SELECT *, list(period) OVER (PARTITION BY symbol, fund_code) AS periods
    FROM (SELECT DISTINCT symbol, fund_code, year, quarter, period FROM valid_trades WHERE transaction_type = 'buy')
), quarters AS (
    SELECT symbol, year, quarter, count(*) AS n_buyers, count(*) FILTER (period = list_min(periods)) AS n_new,
           count(*) FILTER (list_contains(periods, period - 1)) AS n_continuing
    FROM buys
    GROUP BY ALL
)
SELECT *, (sum(n_new) OVER (PARTITION BY symbol ORDER BY year, quarter))::BIGINT AS buyers_to_date FROM quarters
