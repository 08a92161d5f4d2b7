-- Uses: load_companies
SELECT * FROM companies
UNION ALL
SELECT * FROM load_companies
