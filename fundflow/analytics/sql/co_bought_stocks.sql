-- Uses: valid_trades
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS support
    FROM (SELECT DISTINCT fund_code, period, symbol FROM valid_trades WHERE transaction_type = 'buy')
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_baskets, count(DISTINCT fund_code) AS n_funds,
       count(*) * (SELECT count(DISTINCT (fund_code, period)) FROM baskets) / (a.support * b.support) AS lift
FROM baskets AS a JOIN baskets AS b USING (fund_code, period)
WHERE a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.support, b.support
HAVING n_funds >= 5
