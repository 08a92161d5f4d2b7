-- Uses: manager_link_rows
WITH listed AS (
    SELECT code AS fund_code, replace(n_stocks, ',', '') AS stocks,
           regexp_extract(replace(portfolio_value, ',', ''), '^\$([0-9]+(?:\.[0-9]+)?) *([KMBT]?)$',
                          ['number', 'unit']) AS amount
    FROM manager_link_rows
    WHERE row_pos > 0 AND code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY url, row_pos) = 1
), sized AS (
    SELECT fund_code,
           try_cast(floor(try_cast(amount.number AS DECIMAL(38, 6))
               * MAP {'': 1, 'K': 1e3, 'M': 1e6, 'B': 1e9, 'T': 1e12}[amount.unit]::BIGINT) AS BIGINT) AS portfolio_usd,
           if(regexp_full_match(stocks, '[0-9]+'), try_cast(stocks AS BIGINT), NULL) AS n_stocks,
           (SELECT count(*) FROM activity WHERE activity.fund_code = listed.fund_code) AS n_trades
    FROM listed
)
SELECT *, n_trades / nullif(n_stocks, 0) AS trades_per_stock,
       if(portfolio_usd IS NULL, NULL,
          cume_dist() OVER (PARTITION BY portfolio_usd IS NULL ORDER BY portfolio_usd)) AS size_percentile
FROM sized
