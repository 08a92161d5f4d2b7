-- Uses: loaded_trades
SELECT symbol, share_change, transaction_type, quarter, year, fund_code, page, fetch_id FROM loaded_trades
