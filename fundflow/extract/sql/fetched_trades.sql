-- The trades of every successful fetch, up to its first bad section.
-- Uses: page_sections
SELECT symbols[i] AS symbol, try_cast(counts[i] AS BIGINT) AS share_change, side AS transaction_type,
       try_cast(quarter AS INTEGER) AS quarter, try_cast(year AS INTEGER) AS year, fund_code,
       page, fetch_id, fetched_at, section_pos, i AS trade_pos, cells[2 * i - 1] AS label
FROM (SELECT *, generate_subscripts(symbols, 1) AS i FROM page_sections)
WHERE first_bad IS NULL OR section_pos < first_bad
