-- Uses: fund_overlaps
SELECT fund_a AS fund_code, fund_b AS neighbour,
       (row_number() OVER (PARTITION BY fund_a ORDER BY similarity DESC, fund_b))::INTEGER AS neighbour_rank,
       similarity
FROM fund_overlaps
WHERE 10 * n_shared >= 3 * n_union
QUALIFY neighbour_rank <= 5
