-- The pages that an activity load asks for.
SELECT DISTINCT id AS fund_code, side, page::INTEGER AS page
FROM funds, unnest(['buy', 'sell']) AS sides(side), unnest(range(5)) AS numbers(page)
WHERE id IS NOT NULL
