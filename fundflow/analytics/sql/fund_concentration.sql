-- Uses: valid_trades
WITH weights AS (
    SELECT fund_code, year, symbol, sum(traded) / sum(sum(traded)) OVER (PARTITION BY fund_code, year) AS weight,
           row_number() OVER (PARTITION BY fund_code, year ORDER BY sum(traded) DESC, symbol) AS place
    FROM valid_trades
    GROUP BY fund_code, year, symbol
)
SELECT fund_code, year, count(*) AS n_symbols, sum(weight * weight) AS concentration,
       arg_min(symbol, place) AS top_symbol, sum(weight) FILTER (place <= 5) AS top5_fraction
FROM weights
GROUP BY ALL
