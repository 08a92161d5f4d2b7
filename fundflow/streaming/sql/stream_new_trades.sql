-- Uses: fetched_trades
SELECT fund_code, symbol, transaction_type, year, quarter,
       min(fetched_at) AS first_seen, first(amount ORDER BY fetched_at, fetch_id) AS first_shares,
       max(fetched_at) AS last_seen, last(amount ORDER BY fetched_at, fetch_id) AS last_shares,
       count(*) AS n_sightings, count(DISTINCT amount) > 1 AS amended
FROM (
    SELECT fund_code, symbol, transaction_type, year, quarter, fetched_at, fetch_id,
           sum(share_change)::BIGINT AS amount
    FROM fetched_trades
    GROUP BY ALL
)
GROUP BY ALL
