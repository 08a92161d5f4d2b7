-- Uses: met_sections
SELECT fund_code, side, page, section_pos, fault, is_loaded,
       if(regexp_full_match(year, '[0-9]{4}'), try_cast(year AS INTEGER), NULL) AS year,
       if(regexp_full_match(quarter, '[1-4]'), try_cast(quarter AS INTEGER), NULL) AS quarter,
       len(symbols)::INTEGER AS n_symbols, len(counts)::INTEGER AS n_counts
FROM met_sections
