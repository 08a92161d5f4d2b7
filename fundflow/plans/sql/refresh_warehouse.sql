-- Uses: load_funds, upsert_companies, fetched_trades, latest_fetches
WITH fresh AS (
    SELECT symbol, share_change, transaction_type, quarter, year, fund_code
    FROM fetched_trades
    WHERE fetch_id IN (SELECT fetch_id FROM latest_fetches)
      AND fund_code IN (SELECT id FROM load_funds)
      AND page BETWEEN 0 AND 4
),
merged AS (
    SELECT *, if(quarter BETWEEN 1 AND 4, year::BIGINT * 4 + quarter, NULL) AS period
    FROM (
        SELECT * FROM fresh
        UNION ALL BY NAME
        SELECT * FROM activity ANTI JOIN fresh USING (fund_code, symbol, transaction_type, year, quarter)
    )
),
versions AS (
    SELECT 'funds' AS table_name, false AS is_new, * FROM funds
    UNION ALL BY NAME SELECT 'funds' AS table_name, true AS is_new, * FROM load_funds
    UNION ALL BY NAME SELECT 'companies' AS table_name, false AS is_new, * FROM companies
    UNION ALL BY NAME SELECT 'companies' AS table_name, true AS is_new, * EXCLUDE (outcome) FROM upsert_companies
    UNION ALL BY NAME SELECT 'activity' AS table_name, false AS is_new, * FROM activity
    UNION ALL BY NAME
    SELECT CASE
               WHEN period IS NULL THEN 'undated'
               WHEN period > (SELECT max(period) FROM merged) - 20 THEN 'activity'
               ELSE 'archive'
           END AS table_name,
           true AS is_new, * EXCLUDE (period)
    FROM merged
),
copies AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
    FROM versions
    GROUP BY ALL
)
SELECT table_name,
       coalesce(sum(n_old), 0)::BIGINT AS old_rows,
       coalesce(sum(n_new), 0)::BIGINT AS new_rows,
       sum(greatest(n_new - n_old, 0))::BIGINT AS n_added,
       sum(greatest(n_old - n_new, 0))::BIGINT AS n_removed,
       if(table_name IN ('funds', 'companies'), NULL, coalesce(sum(n_new * share_change), 0))::BIGINT AS total_shares
FROM (VALUES ('funds'), ('companies'), ('activity'), ('archive'), ('undated')) AS refreshed(table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
