-- Uses: valid_trades, symbol_industries
WITH nets AS (
    SELECT fund_code, year, quarter, known_industry AS industry, sum(bought - sold) AS net
    FROM valid_trades JOIN symbol_industries USING (symbol)
    WHERE known_industry <> 'Unknown'
    GROUP BY ALL
), rotations AS (
    SELECT year, quarter, first(industry ORDER BY net, industry) AS from_industry,
           first(industry ORDER BY net DESC, industry) AS to_industry, min(net) AS lowest, max(net) AS highest
    FROM nets
    GROUP BY fund_code, year, quarter
    HAVING lowest < 0 AND highest > 0
)
SELECT year, quarter, from_industry, to_industry, count(*) AS n_funds, sum(-lowest)::BIGINT AS shares_out,
       sum(highest)::BIGINT AS shares_in
FROM rotations
GROUP BY ALL
