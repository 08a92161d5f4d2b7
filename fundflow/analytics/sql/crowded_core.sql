-- Uses: accumulations, accumulation_ends
WITH RECURSIVE peeling AS (
    SELECT *, false AS is_settled FROM accumulations
    UNION ALL
    SELECT fund_code, symbol, bool_and(stays) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY fund_code) >= 5 AND count(*) OVER (PARTITION BY symbol) >= 3 AS stays
        FROM peeling
        WHERE NOT is_settled
    )
    QUALIFY stays
), core AS (
    SELECT 'fund' AS kind, fund_code AS code, count(*) AS core_links FROM peeling WHERE is_settled GROUP BY code
    UNION ALL
    SELECT 'symbol', symbol, count(*) FROM peeling WHERE is_settled GROUP BY symbol
)
SELECT kind, code, count(*) AS n_links, core_links FROM core JOIN accumulation_ends USING (kind, code) GROUP BY ALL
