-- Uses: latest_fetches, page_requests, loaded_trades
SELECT fetch_id, fund_code, side, page, coalesce(length(html), 0) AS n_chars,
       coalesce(n_trades, 0) AS n_trades, coalesce(total_shares, 0)::BIGINT AS total_shares
FROM latest_fetches
JOIN page_requests USING (fund_code, side, page)
LEFT JOIN (
    SELECT fetch_id, count(*) AS n_trades, sum(share_change) AS total_shares FROM loaded_trades GROUP BY ALL
) USING (fetch_id)
