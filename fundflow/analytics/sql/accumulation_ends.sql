-- Every link between a fund and a stock, once from each end.
-- Uses: accumulations
SELECT 'fund' AS kind, fund_code AS code, 'symbol' AS other_kind, symbol AS other_code FROM accumulations
UNION ALL
SELECT 'symbol', symbol, 'fund', fund_code FROM accumulations
