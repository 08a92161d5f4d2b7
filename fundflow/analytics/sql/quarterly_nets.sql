-- Uses: valid_trades
SELECT fund_code, symbol, year, quarter, period, sum(bought - sold)::BIGINT AS net FROM valid_trades GROUP BY ALL
