-- Uses: quarterly_nets, stock_votes
WITH stances AS (
    SELECT fund_code, if(net > 0, n_buyers, n_sellers) - 1 AS allies, if(net > 0, n_sellers, n_buyers) AS opponents
    FROM quarterly_nets JOIN stock_votes USING (symbol, year, quarter)
    WHERE net <> 0
)
SELECT fund_code, count(*) FILTER (allies > opponents) AS n_with,
       count(*) FILTER (allies < opponents) AS n_against, count(*) FILTER (allies = opponents) AS n_undecided,
       n_against / nullif(n_with + n_against, 0) AS contrarian_ratio
FROM stances
GROUP BY fund_code
