-- Uses: load_activity
WITH old AS (
    SELECT fund_code, symbol, transaction_type, year, quarter, count(*) AS n, sum(share_change) AS shares
    FROM activity
    WHERE fund_code IS NOT NULL AND symbol IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL
    GROUP BY ALL
), fresh AS (
    SELECT fund_code, symbol, transaction_type, year, quarter, count(*) AS n, sum(share_change) AS shares
    FROM load_activity
    GROUP BY ALL
), shown AS (
    SELECT DISTINCT fund_code, transaction_type, year, quarter, true AS is_shown FROM load_activity
)
SELECT fund_code, symbol, transaction_type, year, quarter,
       CASE WHEN old.n IS NULL THEN 'added' WHEN fresh.n IS NOT NULL THEN 'amended'
            WHEN is_shown THEN 'withdrawn' ELSE 'not_covered' END AS difference,
       coalesce(old.n, 0) AS stored_rows, coalesce(fresh.n, 0) AS fresh_rows,
       coalesce(old.shares, 0)::BIGINT AS stored_shares, coalesce(fresh.shares, 0)::BIGINT AS fresh_shares
FROM old
FULL JOIN fresh USING (fund_code, symbol, transaction_type, year, quarter)
LEFT JOIN shown USING (fund_code, transaction_type, year, quarter)
WHERE stored_rows <> fresh_rows OR stored_shares <> fresh_shares
