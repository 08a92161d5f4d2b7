SELECT row_number() OVER (
    ORDER BY fund_code NULLS FIRST, symbol NULLS FIRST, share_change NULLS FIRST, transaction_type,
             quarter NULLS FIRST, year NULLS FIRST
) AS id, *
FROM activity
