-- Uses: valid_trades
SELECT symbol, floor((period + age) / 4)::INTEGER AS year, ((quarter - 1 + age) % 4 + 1)::INTEGER AS quarter,
       sum(if(age = 0, bought - sold, 0))::BIGINT AS net_shares, sum(bought - sold)::BIGINT AS trailing_net_shares,
       count(*) AS trailing_trades, count(DISTINCT fund_code) AS trailing_funds
FROM valid_trades, unnest(range(4)) AS ages(age)
WHERE period + age <= (SELECT max(period) FROM valid_trades)
GROUP BY 1, 2, 3
