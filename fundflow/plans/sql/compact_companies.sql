-- Uses: preferred_companies
SELECT *
FROM preferred_companies
JOIN (SELECT symbol, count(*) AS n_copies FROM companies GROUP BY ALL) USING (symbol)
JOIN (SELECT symbol, count(*) AS n_versions FROM (SELECT DISTINCT * FROM companies) GROUP BY ALL) USING (symbol)
