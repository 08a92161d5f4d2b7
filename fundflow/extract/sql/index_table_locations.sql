-- This numbers tables rightly up to the first nested one, and reads common entities only.
WITH latest AS (
    SELECT list_name, page, table_idx, last(html ORDER BY fetched_at, fetch_id) AS html
    FROM index_pages JOIN table_sources USING (list_name)
    WHERE status = 200
    GROUP BY ALL
), readable AS (
    SELECT list_name, page, table_idx, list_filter(
        regexp_extract_all(html, '(?is)<table\b.*?</table>'),
        lambda t: NOT regexp_matches(t, '^<[^>]*display: *none') AND regexp_matches(t, '>[^<]*[^<\s]')
    ) AS shown
    FROM latest
    WHERE html IS NOT NULL
), first_rows AS (
    SELECT list_name, page, table_idx, generate_subscripts(shown, 1) - 1 AS found_idx,
           regexp_split_to_array(regexp_extract(unnest(shown), '(?is)<tr\b.*?</tr>'), '(?i)<t[dh]\b')[2:] AS tds
    FROM readable
), titles AS (
    SELECT list_name, page, found_idx, abs(found_idx - table_idx) AS distance,
           trim(regexp_replace(array_to_string(list_transform(
               regexp_extract_all(regexp_replace('<' || td, '<[^>]*>', '', 'g'), '&#?\w+;|[^&]+|&'),
               lambda piece: CASE
                   WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(piece[3:-2]::INTEGER)
                   ELSE replace(piece, '&nbsp;', ' ')
               END), ''), '[\s\pZ]+', ' ', 'g')) AS title
    FROM first_rows, unnest(tds) AS cells(td)
), fits AS (
    SELECT list_name, page, found_idx, distance, count(DISTINCT CASE
        WHEN title IN ('Symbol', 'Ticker') THEN 'symbol'
        WHEN title IN ('Security', 'Company') THEN 'name'
        WHEN title IN ('GICS Sector', 'Sector [10]') THEN 'industry'
        WHEN title IN ('GICS Sub-Industry', 'Industry [10]') THEN 'sub_industry'
    END) AS n_columns
    FROM titles
    GROUP BY ALL
    HAVING bool_or(title IN ('Symbol', 'Ticker'))
), best AS (
    SELECT * FROM fits
    WHERE n_columns > 1 OR distance = 0
    QUALIFY row_number() OVER (PARTITION BY list_name, page ORDER BY n_columns DESC, distance, found_idx) = 1
)
SELECT list_name, page, table_idx, found_idx::INTEGER AS found_idx, coalesce(n_columns, 0)::INTEGER AS n_columns,
       CASE WHEN distance = 0 THEN 'in_place' WHEN distance > 0 THEN 'moved' ELSE 'absent' END AS state
FROM readable LEFT JOIN best USING (list_name, page)
