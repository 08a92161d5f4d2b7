-- Uses: listed_funds, load_companies, listed_funds_trades
SELECT 'funds' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_keys, NULL::BIGINT AS total_shares
FROM listed_funds
UNION ALL
SELECT 'companies', count(*), count(DISTINCT symbol), NULL FROM load_companies
UNION ALL
SELECT 'activity', count(*), count(DISTINCT fund_code), coalesce(sum(share_change), 0)::BIGINT
FROM listed_funds_trades
