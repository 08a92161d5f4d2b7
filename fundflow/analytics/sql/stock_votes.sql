-- Uses: quarterly_nets
SELECT symbol, year, quarter, count(*) FILTER (net > 0) AS n_buyers, count(*) FILTER (net < 0) AS n_sellers
FROM quarterly_nets
GROUP BY ALL
