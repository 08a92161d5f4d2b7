-- Uses: fetched_trades, latest_fetches
SELECT * EXCLUDE (section_pos, trade_pos, label) FROM fetched_trades SEMI JOIN latest_fetches USING (fetch_id)
