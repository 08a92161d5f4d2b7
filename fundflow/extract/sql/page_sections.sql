-- Every section of every successful fetch of a fund's history, with what is wrong with it.
WITH fetches AS (
    SELECT DISTINCT * EXCLUDE (html), string_split(html, 'colspan="5"><b>')[2:] AS texts
    FROM activity_pages
    WHERE status = 200 AND fund_code IS NOT NULL AND side IN ('buy', 'sell')
), cut AS (
    SELECT * EXCLUDE (texts), unnest(texts) AS text, generate_subscripts(texts, 1)::INTEGER AS section_pos
    FROM fetches
), parsed AS (
    SELECT * EXCLUDE (text), text[2:2] AS quarter, text[16:19] AS year,
           regexp_extract_all(text, '(?s)' || regexp_escape('/m/hist/hist.php?f=' || fund_code || '&s=')
                                    || '(.*?)" title="Holding/activity history', 1) AS symbols,
           regexp_extract_all(text, '(?s)<td class="' || side || '">(.*?)</td>', 1) AS cells
    FROM cut
), counted AS (
    SELECT *, list_transform(list_filter(cells, lambda cell, i: i % 2 = 0),
                             lambda cell: trim(replace(cell, ',', ''), ' ')) AS counts
    FROM parsed
), checked AS (
    SELECT *, CASE
        WHEN len(symbols) <> len(counts) THEN 'length_mismatch'
        WHEN len(list_filter(counts, lambda n: NOT regexp_full_match(n, '[+-]?[0-9]+')
                                               OR try_cast(n AS BIGINT) IS NULL)) > 0 THEN 'bad_number'
        WHEN NOT (regexp_full_match(quarter, '[1-4]') AND regexp_full_match(year, '[0-9]{4}')) THEN 'bad_period'
    END AS fault
    FROM counted
)
SELECT *, min(section_pos) FILTER (fault IS NOT NULL) OVER (PARTITION BY fetch_id) AS first_bad
FROM checked
