-- Uses: stock_votes
WITH stocks AS (
    SELECT symbol, year, quarter, n_buyers + n_sellers AS n_funds, n_buyers,
           sum(n_buyers) OVER market / sum(n_buyers + n_sellers) OVER market AS market_ratio
    FROM stock_votes
    WINDOW market AS (PARTITION BY year, quarter)
)
SELECT *, abs(n_buyers / n_funds - market_ratio) AS observed_gap,
       CASE WHEN market_ratio IN (0, 1) THEN 0 ELSE list_sum(list_transform(range(n_funds + 1), lambda k:
           abs(k / n_funds - market_ratio) * exp(
               lgamma(n_funds + 1) - lgamma(k + 1) - lgamma(n_funds - k + 1)
               + k * ln(market_ratio) + (n_funds - k) * ln(1 - market_ratio))
       )) END AS expected_gap
FROM stocks
WHERE n_funds >= 5
