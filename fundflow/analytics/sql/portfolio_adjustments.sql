-- Uses: quarterly_nets
WITH moves AS (SELECT *, net > 0 AS is_buy FROM quarterly_nets WHERE net <> 0)
SELECT this.fund_code, this.year, this.quarter,
       count(*) FILTER (this.is_buy) AS n_bought, count(*) FILTER (NOT this.is_buy) AS n_sold,
       count(*) FILTER (earlier.is_buy IS NULL) AS n_new,
       count(*) FILTER (earlier.is_buy = this.is_buy) AS n_continued,
       count(*) FILTER (earlier.is_buy <> this.is_buy) AS n_reversed
FROM moves AS this
ASOF LEFT JOIN moves AS earlier
  ON earlier.fund_code = this.fund_code AND earlier.symbol = this.symbol AND this.period > earlier.period
GROUP BY ALL
