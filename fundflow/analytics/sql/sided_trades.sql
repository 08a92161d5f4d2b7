-- Every stored row, with its amount as shares bought, sold and traded. A null amount is 0.
SELECT *, coalesce(share_change, 0) AS traded,
       if(transaction_type = 'buy', traded, 0) AS bought, if(transaction_type = 'sell', traded, 0) AS sold,
       year::BIGINT * 4 + quarter - 1 AS period
FROM activity
