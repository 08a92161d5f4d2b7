-- Uses: load_funds
WITH old AS (SELECT id, min(fund) AS old_fund, true AS in_old FROM funds GROUP BY id),
     fresh AS (SELECT id, min(fund) AS new_fund, true AS in_new FROM load_funds GROUP BY id)
SELECT id, CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'renamed' END AS difference,
       old_fund, new_fund, coalesce(n_trades, 0) AS n_trades
FROM old
FULL JOIN fresh USING (id)
LEFT JOIN (SELECT fund_code AS id, count(*) AS n_trades FROM activity GROUP BY ALL) USING (id)
WHERE id IS NOT NULL AND (in_old IS DISTINCT FROM in_new OR old_fund IS DISTINCT FROM new_fund)
