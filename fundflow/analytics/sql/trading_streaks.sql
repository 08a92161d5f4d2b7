-- Uses: quarterly_nets
WITH islands AS (
    SELECT *, period - row_number() OVER (PARTITION BY fund_code, symbol, sign(net) ORDER BY period) AS island
    FROM quarterly_nets
    WHERE net <> 0
), streaks AS (
    SELECT fund_code, symbol, arg_min(year, period) AS start_year, arg_min(quarter, period) AS start_quarter,
           if(net > 0, 'buy', 'sell') AS direction, count(*)::INTEGER AS n_quarters,
           sum(net)::BIGINT AS net_shares, max(period) AS last_period
    FROM islands
    GROUP BY fund_code, symbol, direction, island
)
SELECT * EXCLUDE (last_period), EXISTS (
    FROM quarterly_nets AS later
    WHERE later.fund_code = streaks.fund_code AND later.symbol = streaks.symbol
      AND later.period = last_period + 1 AND sign(later.net) = -sign(net_shares)
) AS reversed
FROM streaks
WHERE n_quarters >= 4
