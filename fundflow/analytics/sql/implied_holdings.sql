-- Uses: loaded_trades
WITH trades AS (
    SELECT DISTINCT fund_code, symbol, year, quarter, transaction_type, share_change,
           regexp_replace(label, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS label
    FROM loaded_trades
    WHERE share_change > 0
), quarters AS (
    SELECT fund_code, symbol, year, quarter, min(share_change)::HUGEINT AS s, if(count(*) = 1, min(label), '') AS said,
           sum(if(transaction_type = 'buy', share_change, -share_change))::BIGINT AS net_shares
    FROM trades
    GROUP BY fund_code, symbol, year, quarter
), parsed AS (
    SELECT *, regexp_extract(said, '^(Add|Reduce|Sell) ([0-9]+)(?:\.([0-9]+))?%$', ['verb', 'whole', 'part']) AS p
    FROM quarters
), stated AS (
    SELECT *, 100 * s * ('1' || repeat('0', length(p.part)))::HUGEINT
               // nullif(try_cast(p.whole || p.part AS HUGEINT), 0) AS held_before,
           CASE WHEN said = 'Buy' THEN s WHEN p.verb = 'Add' THEN held_before + s ELSE held_before - s END AS held,
           sum(net_shares) OVER (PARTITION BY fund_code, symbol ORDER BY year, quarter) AS total
    FROM parsed
)
SELECT own.fund_code, own.symbol, own.year, own.quarter, own.net_shares,
       (anchor.held + own.total - anchor.total)::BIGINT AS holding,
       CASE WHEN own.held NOTNULL THEN 'stated' WHEN anchor.held NOTNULL THEN 'carried' ELSE 'unknown' END AS basis
FROM stated AS own
LEFT JOIN (FROM stated WHERE held NOTNULL) AS anchor USING (fund_code, symbol)
QUALIFY row_number() OVER (
    PARTITION BY own.fund_code, own.symbol, own.year, own.quarter
    ORDER BY (anchor.year, anchor.quarter) > (own.year, own.quarter),
             abs(4 * (anchor.year - own.year) + anchor.quarter - own.quarter)
) = 1
