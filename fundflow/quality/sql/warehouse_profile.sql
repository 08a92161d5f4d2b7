WITH cells(table_name, column_name, value, number, is_orphan) AS (
    SELECT 'activity', 'symbol', symbol, NULL, symbol NOT IN (SELECT symbol FROM companies) FROM activity
    UNION ALL SELECT 'activity', 'share_change', share_change::VARCHAR, share_change, NULL FROM activity
    UNION ALL SELECT 'activity', 'transaction_type', transaction_type, NULL, NULL FROM activity
    UNION ALL SELECT 'activity', 'quarter', quarter::VARCHAR, quarter, NULL FROM activity
    UNION ALL SELECT 'activity', 'year', year::VARCHAR, year, NULL FROM activity
    UNION ALL SELECT 'activity', 'fund_code', fund_code, NULL, NOT EXISTS (FROM funds WHERE id = fund_code)
              FROM activity
    UNION ALL SELECT 'funds', unnest(['id', 'fund']), unnest([id, fund]), NULL, NULL FROM funds
    UNION ALL SELECT 'companies', unnest(['symbol', 'name', 'industry', 'sub_industry']),
                     unnest([symbol, name, industry, sub_industry]), NULL, NULL FROM companies
), counts AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
), declared(table_name, column_name) AS (
    SELECT 'activity', unnest(['symbol', 'share_change', 'transaction_type', 'quarter', 'year', 'fund_code'])
    UNION ALL SELECT 'funds', unnest(['id', 'fund'])
    UNION ALL SELECT 'companies', unnest(['symbol', 'name', 'industry', 'sub_industry'])
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_nulls, count(value) AS n_distinct,
       first(value ORDER BY n DESC, number, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       if(table_name = 'activity' AND column_name IN ('symbol', 'fund_code'),
          coalesce(sum(n) FILTER (is_orphan AND value IS NOT NULL), 0), NULL)::BIGINT AS n_orphans
FROM declared LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name
