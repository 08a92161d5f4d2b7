-- Uses: valid_trades
WITH moves AS (
    SELECT *, count(*) OVER (PARTITION BY fund_code) AS n_moves
    FROM (SELECT DISTINCT fund_code, symbol, transaction_type, period FROM valid_trades)
)
SELECT echo.fund_code AS follower, origin.fund_code AS leader, echo.n_moves, count(*) AS n_echoed,
       count(*) / echo.n_moves AS echo_ratio
FROM moves AS echo JOIN moves AS origin USING (symbol, transaction_type)
WHERE origin.period = echo.period - 1 AND origin.fund_code <> echo.fund_code
GROUP BY follower, leader, echo.n_moves
HAVING n_echoed >= 10 AND echo_ratio >= 0.5
