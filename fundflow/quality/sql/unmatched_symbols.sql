WITH unmatched AS (
    SELECT symbol, count(*) AS n_trades, count(DISTINCT fund_code) AS n_funds,
           coalesce(sum(share_change), 0)::BIGINT AS total_shares
    FROM activity ANTI JOIN companies USING (symbol)
    WHERE symbol IS NOT NULL
    GROUP BY symbol
), listed AS (
    SELECT DISTINCT symbol AS candidate, upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) AS bare FROM companies
)
SELECT unmatched.*, count(candidate) AS n_candidates,
       if(count(candidate) = 1, min(candidate), NULL) AS suggested_symbol
FROM unmatched LEFT JOIN listed ON bare <> '' AND bare = upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g'))
GROUP BY ALL
