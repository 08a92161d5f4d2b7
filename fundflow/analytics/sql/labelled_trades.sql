-- Uses: fund_names, preferred_companies
SELECT activity.*, fund, name AS company_name,
       coalesce(industry, 'Unknown') AS industry, coalesce(sub_industry, 'Unknown') AS sub_industry
FROM activity LEFT JOIN fund_names USING (fund_code) LEFT JOIN preferred_companies USING (symbol)
