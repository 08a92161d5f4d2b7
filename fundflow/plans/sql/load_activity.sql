-- Uses: loaded_trades
SELECT symbol, share_change, transaction_type, quarter, year, fund_code FROM loaded_trades
