-- Uses: loaded_trades
SELECT fund_code, year, quarter,
       count(*) FILTER (word = 'Buy') AS n_opened, count(*) FILTER (word = 'Add') AS n_added,
       count(*) FILTER (word = 'Reduce') AS n_reduced, count(*) FILTER (word = 'Sell') AS n_closed,
       count(*) FILTER (word NOT IN ('Buy', 'Add', 'Reduce', 'Sell')) AS n_other
FROM (SELECT *, regexp_extract(label, '[A-Za-z]+') AS word FROM loaded_trades)
GROUP BY ALL
