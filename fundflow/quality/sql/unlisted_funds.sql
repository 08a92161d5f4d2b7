-- Uses: page_trades
SELECT fund_code, count(DISTINCT fetch_id) AS n_pages, count(*) AS n_trades,
       sum(share_change)::BIGINT AS total_shares, max(fetched_at) AS newest_fetch
FROM page_trades ANTI JOIN funds ON id = fund_code
WHERE page BETWEEN 0 AND 4
GROUP BY fund_code
