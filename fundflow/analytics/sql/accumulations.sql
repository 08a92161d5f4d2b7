-- Uses: valid_trades
SELECT fund_code, symbol FROM valid_trades GROUP BY ALL HAVING sum(bought - sold) > 0
