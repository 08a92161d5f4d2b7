-- Every ordered pair of different funds that traded a stock in common.
-- Uses: valid_trades
WITH portfolios AS (
    SELECT *, count(*) OVER (PARTITION BY fund_code) AS size
    FROM (SELECT DISTINCT fund_code, symbol FROM valid_trades)
)
SELECT a.fund_code AS fund_a, b.fund_code AS fund_b, count(*) AS n_shared,
       a.size + b.size - n_shared AS n_union, n_shared / n_union AS similarity
FROM portfolios AS a JOIN portfolios AS b ON a.symbol = b.symbol AND a.fund_code <> b.fund_code
GROUP BY a.fund_code, b.fund_code, a.size, b.size
