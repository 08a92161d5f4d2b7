-- Uses: listed_funds
SELECT * FROM listed_funds
UNION ALL
SELECT * FROM funds WHERE NOT EXISTS (FROM listed_funds)
