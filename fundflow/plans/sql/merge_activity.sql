-- Uses: load_activity
SELECT *, 'kept' AS origin
FROM activity ANTI JOIN load_activity USING (fund_code, symbol, transaction_type, year, quarter)
UNION ALL
SELECT *, 'replaced'
FROM load_activity SEMI JOIN activity USING (fund_code, symbol, transaction_type, year, quarter)
UNION ALL
SELECT *, 'inserted'
FROM load_activity ANTI JOIN activity USING (fund_code, symbol, transaction_type, year, quarter)
