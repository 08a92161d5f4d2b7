-- Uses: load_companies, preferred_companies
SELECT fresh.*, CASE
    WHEN old.symbol IS NULL THEN 'inserted'
    WHEN [fresh.name, fresh.industry, fresh.sub_industry]
         IS NOT DISTINCT FROM [old.name, old.industry, old.sub_industry] THEN 'unchanged'
    ELSE 'updated'
END AS outcome
FROM load_companies AS fresh LEFT JOIN preferred_companies AS old ON fresh.symbol = old.symbol
UNION ALL
SELECT *, 'kept' FROM preferred_companies ANTI JOIN load_companies USING (symbol)
