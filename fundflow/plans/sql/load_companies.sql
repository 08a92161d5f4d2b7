-- Uses: unified_constituents
SELECT symbol, name, industry, sub_industry
FROM unified_constituents
QUALIFY ordinal = min(ordinal) OVER (PARTITION BY symbol)
