-- Uses: unified_constituents
SELECT symbol, list_sort(list_distinct(list(industry))) AS industries, count(*) AS n_rows,
       count(DISTINCT list_name) AS n_lists, first(list_name ORDER BY ordinal) AS kept_list,
       first(industry ORDER BY ordinal) AS kept_industry
FROM unified_constituents
GROUP BY symbol
HAVING count(DISTINCT industry) > 1
