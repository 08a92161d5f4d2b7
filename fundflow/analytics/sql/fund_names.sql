SELECT id AS fund_code, min(fund) AS fund FROM funds GROUP BY id
