-- Every listed symbol, with its industry's synonym replaced and the list's own spelling beside it.
-- Uses: stacked_constituents
SELECT * EXCLUDE (industry), industry AS spelling, CASE industry
    WHEN 'Healthcare' THEN 'Health Care'
    WHEN 'Consumer Cyclical' THEN 'Consumer Discretionary'
    WHEN 'Financials' THEN 'Financial Services'
    WHEN 'Consumer Staples' THEN 'Consumer Defensive'
    WHEN 'Materials' THEN 'Basic Materials'
    ELSE industry
END AS industry
FROM stacked_constituents
WHERE symbol IS NOT NULL
