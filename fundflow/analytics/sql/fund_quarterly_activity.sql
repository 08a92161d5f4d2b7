-- Uses: sided_trades
SELECT fund_code, year, quarter, sum(bought)::BIGINT AS buy_shares, sum(sold)::BIGINT AS sell_shares,
       sum(traded)::BIGINT AS total_shares, count(*) AS n_trades
FROM sided_trades
GROUP BY ALL
