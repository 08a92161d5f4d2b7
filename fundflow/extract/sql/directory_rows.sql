-- The rows of every successful fetch of a manager page. This reads well-formed rows and common entities only.
WITH fetches AS (
    SELECT DISTINCT url, fetch_id, fetched_at,
           regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '<!>', 'g'), '(?is)<tr\b.*?</tr>') AS trs
    FROM manager_pages
    WHERE status = 200
), table_rows AS (
    SELECT * EXCLUDE (trs), generate_subscripts(trs, 1) AS tr_pos,
           regexp_extract_all(unnest(trs), '(?is)<td\b.*?</td>') AS tds
    FROM fetches
), data_rows AS (
    SELECT *, (row_number() OVER (PARTITION BY fetch_id ORDER BY tr_pos) - 1)::INTEGER AS row_pos,
           regexp_extract(tds[1], '(?is)<a\b.*?</a>') AS link
    FROM table_rows
    WHERE len(tds) > 0
    QUALIFY min(len(tds)) OVER (PARTITION BY fetch_id) >= 3
), linked AS (
    SELECT *, nullif(regexp_extract(link, '(?i)\shref=("[^"]*"|''[^'']*'')', 1), '')[2:-2] AS href FROM data_rows
), texts AS (
    SELECT *, list_transform([if(href IS NULL, tds[1], link), tds[2], tds[3], href], lambda markup:
        array_to_string(list_transform(
            regexp_split_to_array(markup, '<("[^"]*"|''[^'']*''|[^>])*>'), lambda node: regexp_replace(
                array_to_string(list_transform(regexp_extract_all(node, '&#?\w+;|[^&]+|&'), lambda piece: CASE
                    WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(piece[3:-2]::INTEGER)
                    ELSE coalesce(MAP {'&amp;': '&', '&nbsp;': chr(160), '&lt;': '<', '&gt;': '>'}[piece], piece)
                END), ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')) AS text
    FROM linked
)
SELECT url, row_pos, text[1] AS label, string_split(text[4], '=')[-1] AS code, text[2] AS portfolio_value,
       text[3] AS n_stocks, fetch_id, fetched_at
FROM texts
