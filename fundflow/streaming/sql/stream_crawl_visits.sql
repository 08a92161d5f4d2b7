WITH fetches AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER history) > 1800000000 AS follows_pause
    FROM (SELECT DISTINCT * EXCLUDE (html) FROM activity_pages WHERE fund_code IS NOT NULL)
    WINDOW history AS (PARTITION BY fund_code ORDER BY fetched_at)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY fund_code ORDER BY fetched_at) AS visit FROM fetches
)
SELECT fund_code, min(fetched_at) AS visit_start, max(fetched_at) AS visit_end, count(*) AS n_fetches,
       (count(DISTINCT (side, page))
           FILTER (status = 200 AND side IN ('buy', 'sell') AND page BETWEEN 0 AND 4))::INTEGER AS n_pages_ok,
       n_pages_ok = 10 AS complete
FROM numbered
GROUP BY fund_code, visit
