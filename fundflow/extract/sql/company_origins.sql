-- Uses: stacked_constituents
SELECT * EXCLUDE (ordinal)
FROM stacked_constituents
WHERE symbol IS NOT NULL
QUALIFY ordinal = min(ordinal) OVER (PARTITION BY symbol)
