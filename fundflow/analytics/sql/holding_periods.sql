-- Lots and matched sales are stretches of one line of shares. A sale consumes the lots that it overlaps.
-- Uses: quarterly_nets
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY fund_code, symbol ORDER BY period) AS step FROM quarterly_nets
), ledger AS (
    SELECT DISTINCT fund_code, symbol, 0::BIGINT AS step, 0::BIGINT AS period, 0::BIGINT AS net,
           0::BIGINT AS matched, 0::BIGINT AS total_bought, 0::BIGINT AS total_matched
    FROM steps
    UNION ALL
    SELECT fund_code, symbol, steps.step, steps.period, steps.net,
           least(greatest(-steps.net, 0), total_bought - total_matched) AS consumed,
           total_bought + greatest(steps.net, 0), total_matched + consumed
    FROM ledger JOIN steps USING (fund_code, symbol)
    WHERE steps.step = ledger.step + 1
), held AS (
    SELECT fund_code, sum((sale.period - lot.period)::HUGEINT * greatest(0,
               least(lot.total_bought, sale.total_matched)
               - greatest(lot.total_bought - lot.net, sale.total_matched - sale.matched))) AS share_quarters
    FROM ledger AS lot JOIN ledger AS sale USING (fund_code, symbol)
    WHERE lot.net > 0 AND sale.matched > 0
    GROUP BY ALL
)
SELECT fund_code, sum(matched)::BIGINT AS matched_shares,
       sum(greatest(-net, 0) - matched)::BIGINT AS unmatched_shares,
       sum(greatest(net, 0) - matched)::BIGINT AS open_shares,
       any_value(share_quarters) / sum(matched) AS mean_quarters_held
FROM ledger LEFT JOIN held USING (fund_code)
GROUP BY ALL
