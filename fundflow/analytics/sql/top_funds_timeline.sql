-- Uses: sided_trades, top_funds_per_symbol
SELECT symbol, fund_code, year, quarter, sum(bought)::BIGINT AS buy_shares, sum(sold)::BIGINT AS sell_shares,
       sum(bought - sold)::BIGINT AS net_shares, count(*) AS n_trades
FROM sided_trades SEMI JOIN top_funds_per_symbol USING (symbol, fund_code)
GROUP BY ALL
