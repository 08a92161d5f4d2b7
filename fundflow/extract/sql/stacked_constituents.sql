-- Uses: html_table_rows
SELECT row_number() OVER (ORDER BY source_rank, page, row_pos) - 1 AS ordinal, list_name, page, row_pos,
       list_filter(cells, lambda c, i: header[i] IN ('Symbol', 'Ticker'))[1] AS symbol,
       list_filter(cells, lambda c, i: header[i] IN ('Security', 'Company'))[1] AS name,
       list_filter(cells, lambda c, i: header[i] IN ('GICS Sector', 'Sector [10]'))[1] AS industry,
       list_filter(cells, lambda c, i: header[i] IN ('GICS Sub-Industry', 'Industry [10]'))[1] AS sub_industry
FROM html_table_rows JOIN table_sources USING (list_name)
