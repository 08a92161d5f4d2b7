-- Uses: unified_constituents
SELECT industry, count(*) AS n_companies, list_sort(list_distinct(list(spelling))) AS spellings
FROM (SELECT * FROM unified_constituents QUALIFY ordinal = min(ordinal) OVER (PARTITION BY symbol))
GROUP BY industry
