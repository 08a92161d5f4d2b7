-- Uses: valid_trades
WITH quartiles AS (
    SELECT fund_code, list(share_change ORDER BY share_change)[ceil(count(*) / 4)::BIGINT] AS lower_quartile,
           list(share_change ORDER BY share_change)[ceil(3 * count(*) / 4)::BIGINT] AS upper_quartile
    FROM valid_trades
    GROUP BY fund_code
)
SELECT symbol, share_change, transaction_type, quarter, year, fund_code, lower_quartile, upper_quartile
FROM valid_trades JOIN quartiles USING (fund_code)
WHERE share_change > upper_quartile + 3::HUGEINT * (upper_quartile - lower_quartile)
