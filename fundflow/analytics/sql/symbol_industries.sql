SELECT symbol, min(industry) AS known_industry FROM companies GROUP BY symbol
