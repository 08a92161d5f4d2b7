-- Uses: labelled_trades
SELECT *, total_shares / nullif(sum(total_shares) OVER (PARTITION BY industry), 0) AS industry_fraction
FROM (
    SELECT industry, sub_industry, coalesce(sum(share_change), 0)::BIGINT AS total_shares, count(*) AS n_trades
    FROM labelled_trades
    GROUP BY ALL
)
