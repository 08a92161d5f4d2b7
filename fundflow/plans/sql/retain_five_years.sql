WITH dated AS (SELECT *, if(quarter BETWEEN 1 AND 4, year::BIGINT * 4 + quarter, NULL) AS period FROM activity)
SELECT CASE
           WHEN period IS NULL THEN 'undated'
           WHEN period > (SELECT max(period) FROM dated) - 20 THEN 'live'
           ELSE 'archive'
       END AS destination,
       year, count(*) AS n_rows, coalesce(sum(share_change), 0)::BIGINT AS total_shares
FROM dated
GROUP BY destination, year
