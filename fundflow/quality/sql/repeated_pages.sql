-- Uses: loaded_trades
WITH contents AS (
    SELECT fund_code, transaction_type AS side, page, count(*) AS n_trades, sum(share_change)::BIGINT AS total_shares,
           list((symbol, share_change, quarter, year) ORDER BY section_pos, trade_pos) AS content
    FROM loaded_trades
    GROUP BY ALL
)
SELECT fund_code, side, page, min(page) OVER (PARTITION BY fund_code, side, content) AS first_page,
       n_trades, total_shares
FROM contents
QUALIFY page > first_page
