-- Uses: met_sections
SELECT fund_code, side, page, section_pos, (i - 1)::INTEGER AS trade_pos, symbols[i] AS symbol,
       cells[2 * i - 1] AS label, cells[2 * i] AS count_text,
       if(regexp_full_match(counts[i], '[+-]?[0-9]+'), try_cast(counts[i] AS BIGINT), NULL) AS share_change,
       is_loaded
FROM (SELECT *, unnest(generate_series(1, greatest(len(symbols), len(counts)))) AS i FROM met_sections)
