-- Uses: valid_trades, fund_overlaps
WITH RECURSIVE links AS (
    SELECT * FROM fund_overlaps WHERE 2 * n_shared >= n_union
), reach AS (
    SELECT DISTINCT fund_code, fund_code AS relative FROM valid_trades
    UNION
    SELECT fund_code, fund_b FROM reach JOIN links ON fund_a = relative
)
SELECT fund_code, min(relative) AS family, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE fund_a = fund_code) AS n_links
FROM reach
GROUP BY fund_code
