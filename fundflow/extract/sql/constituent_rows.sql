-- The body rows of every successful fetch of an index page. This reads tables that do not follow a nested one,
-- and common entities only. Cells are laid out one by one, each at the first free position of its row.
WITH RECURSIVE fetches AS (
    SELECT DISTINCT fetch_id, regexp_extract_all(list_filter(
        regexp_extract_all(html, '(?is)<table\b.*?</table>'),
        lambda t: NOT regexp_matches(t, '^<[^>]*display: *none') AND regexp_matches(t, '>[^<]*[^<\s]')
    )[table_idx + 1], '(?is)<tr\b.*?</tr>') AS trs
    FROM index_pages JOIN table_sources USING (list_name)
    WHERE status = 200
), table_rows AS (
    SELECT fetch_id, generate_subscripts(trs, 1) AS y, regexp_split_to_array(unnest(trs), '(?i)<t[dh]\b')[2:] AS tds
    FROM fetches
), cells AS (
    SELECT fetch_id, y, row_number() OVER (PARTITION BY fetch_id ORDER BY y, td_pos) AS n,
           coalesce(try_cast(regexp_extract(td, '^[^>]*colspan="([0-9]+)"', 1) AS INTEGER), 1) AS width,
           coalesce(try_cast(regexp_extract(td, '^[^>]*rowspan="([0-9]+)"', 1) AS INTEGER), 1) AS height,
           nullif(trim(regexp_replace(array_to_string(list_transform(
               regexp_extract_all(regexp_replace('<' || td, '<[^>]*>', '', 'g'), '&#?\w+;|[^&]+|&'),
               lambda piece: CASE
                   WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(piece[3:-2]::INTEGER)
                   ELSE coalesce(MAP {'&amp;': '&', '&nbsp;': ' ', '&lt;': '<', '&gt;': '>'}[piece], piece)
               END), ''), '[\s\pZ]+', ' ', 'g')), '') AS value
    FROM (SELECT fetch_id, y, unnest(tds) AS td, generate_subscripts(tds, 1) AS td_pos FROM table_rows)
), placed AS (
    SELECT fetch_id, 0::BIGINT AS n, 0::BIGINT AS x, []::BIGINT[] AS taken_through FROM fetches
    UNION ALL
    SELECT fetch_id, n, x, list_transform(range(1, greatest(len(taken_through) + 1, x + width)),
                                          lambda i: if(i >= x AND i < x + width, y + height - 1, taken_through[i]))
    FROM (
        SELECT cells.*, taken_through,
               list_position(list_transform(taken_through || [0], lambda taken: taken < y), true) AS x
        FROM placed JOIN cells ON cells.fetch_id = placed.fetch_id AND cells.n = placed.n + 1
    )
), covered AS (
    SELECT fetch_id, down AS y, map(list(across), list(value)) AS value_at, max(across) AS row_width
    FROM cells JOIN placed USING (fetch_id, n),
         unnest(range(y, y + height)) AS ys(down), unnest(range(x, x + width)) AS xs(across)
    GROUP BY ALL
), grid AS (
    SELECT * FROM table_rows LEFT JOIN covered USING (fetch_id, y)
)
SELECT DISTINCT list_name, page, (body.y - 2)::INTEGER AS row_pos,
       list_transform(range(head.row_width), lambda i: head.value_at[i + 1]) AS header,
       list_transform(range(greatest(head.row_width, body.row_width)), lambda i: body.value_at[i + 1]) AS cells,
       fetch_id, fetched_at
FROM grid AS head JOIN grid AS body USING (fetch_id) JOIN index_pages USING (fetch_id)
WHERE head.y = 1 AND body.y > 1
