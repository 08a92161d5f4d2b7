WITH limited(table_name, column_name, value, max_length) AS (
    SELECT 'companies', 'symbol', symbol, 10 FROM companies
    UNION ALL SELECT 'companies', 'name', name, 255 FROM companies
    UNION ALL SELECT 'companies', 'industry', industry, 255 FROM companies
    UNION ALL SELECT 'companies', 'sub_industry', sub_industry, 255 FROM companies
    UNION ALL SELECT 'funds', 'id', id, 30 FROM funds
    UNION ALL SELECT 'funds', 'fund', fund, 255 FROM funds
    UNION ALL SELECT 'activity', 'symbol', symbol, 10 FROM activity
    UNION ALL SELECT 'activity', 'transaction_type', transaction_type, 10 FROM activity
    UNION ALL SELECT 'activity', 'fund_code', fund_code, 10 FROM activity
)
SELECT table_name, column_name, 'too_long' AS rule, value, count(*) AS n_rows
FROM limited
WHERE length(value) > max_length
GROUP BY ALL
UNION ALL
SELECT 'funds', 'fund', 'not_unique', fund, count(*) FROM funds GROUP BY fund HAVING count(fund) > 1
