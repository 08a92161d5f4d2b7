SELECT *
FROM companies
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY industry NULLS LAST, sub_industry NULLS LAST, name NULLS LAST
) = 1
