WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, share_change, transaction_type, quarter, year, fund_code) AS nth
    FROM activity
)
SELECT fund_code, count(*) AS n_rows, coalesce(sum(share_change), 0)::BIGINT AS total_shares,
       count(*) FILTER (nth > 1) AS surplus_rows,
       coalesce(sum(share_change) FILTER (nth > 1), 0)::BIGINT AS surplus_shares,
       surplus_rows / n_rows AS surplus_fraction
FROM numbered
GROUP BY fund_code
HAVING surplus_rows > 0
