-- Uses: html_table_rows
WITH titles AS (
    SELECT DISTINCT list_name, page, unnest(header) AS title, generate_subscripts(header, 1) AS position
    FROM html_table_rows
), mapped AS (
    SELECT *, CASE
        WHEN title IN ('Symbol', 'Ticker') THEN 'symbol'
        WHEN title IN ('Security', 'Company') THEN 'name'
        WHEN title IN ('GICS Sector', 'Sector [10]') THEN 'industry'
        WHEN title IN ('GICS Sub-Industry', 'Industry [10]') THEN 'sub_industry'
    END AS meaning
    FROM titles
), chosen AS (
    SELECT *, min(position) OVER (PARTITION BY list_name, page, meaning) AS leftmost FROM mapped
)
SELECT list_name, title, if(position = leftmost, meaning, NULL) AS column_name, count(DISTINCT page) AS n_pages
FROM chosen
GROUP BY ALL
