-- Uses: fund_overlaps
SELECT * FROM fund_overlaps WHERE fund_a < fund_b AND 2 * n_shared >= n_union
