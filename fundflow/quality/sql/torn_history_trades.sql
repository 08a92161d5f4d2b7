-- Uses: fetched_trades, loaded_trades, latest_fetches, page_requests, stream_crawl_visits
WITH visited AS (
    SELECT f.fund_code, side, page, fetch_id, visit_start
    FROM activity_pages AS f
    JOIN stream_crawl_visits AS v ON v.fund_code = f.fund_code AND fetched_at BETWEEN visit_start AND visit_end
    WHERE status = 200 AND page BETWEEN 0 AND 4
    QUALIFY row_number()
        OVER (PARTITION BY f.fund_code, side, page, visit_start ORDER BY fetched_at DESC, fetch_id DESC) = 1
), loaded AS (
    FROM visited
    WHERE fetch_id IN (SELECT fetch_id FROM latest_fetches JOIN page_requests USING (fund_code, side, page))
), taken AS (
    SELECT fund_code, transaction_type, symbol, year, quarter, count(*) AS n_rows, sum(share_change) AS n_shares
    FROM loaded_trades
    GROUP BY ALL
), shown AS (
    SELECT t.*, visit_start, [t.page, section_pos, trade_pos] AS place, n_rows, n_shares
    FROM fetched_trades AS t
    LEFT JOIN taken USING (fund_code, transaction_type, symbol, year, quarter)
    JOIN (SELECT fetch_id, visit_start FROM visited SEMI JOIN loaded USING (fund_code, side, visit_start))
        USING (fetch_id)
), beyond AS (
    SELECT shown.*, early.page AS edge, late.page - early.page AS direction,
           list_transform(place, lambda n: n * (late.page - early.page)) AS step
    FROM loaded AS early
    JOIN loaded AS late USING (fund_code, side)
    JOIN shown ON shown.fund_code = early.fund_code AND transaction_type = early.side
              AND shown.visit_start = early.visit_start
    WHERE abs(late.page - early.page) = 1 AND early.visit_start < late.visit_start
      AND sign(shown.page - early.page) = late.page - early.page
), missing AS (
    FROM beyond
    QUALIFY count(n_rows) OVER (PARTITION BY fund_code, transaction_type, edge, direction ORDER BY step) = 0
), per_copy AS (
    SELECT fund_code, transaction_type, symbol, year, quarter, visit_start, n_rows, n_shares,
           count(*) AS n_shown, sum(share_change) AS shares
    FROM shown
    GROUP BY ALL
), keys AS (
    SELECT fund_code, transaction_type, symbol, year, quarter,
           if(n_rows > max(n_shown), 'doubled', 'missing') AS verdict, coalesce(n_rows, 0) AS loaded_rows,
           coalesce(n_shares, 0)::BIGINT AS loaded_shares, arg_max(shares, visit_start)::BIGINT AS shown_shares
    FROM per_copy
    GROUP BY fund_code, transaction_type, symbol, year, quarter, n_rows, n_shares
)
SELECT * FROM keys WHERE verdict = 'doubled'
UNION ALL
SELECT * FROM keys SEMI JOIN missing USING (fund_code, transaction_type, symbol, year, quarter)
