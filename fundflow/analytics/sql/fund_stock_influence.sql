-- Uses: accumulation_ends
WITH RECURSIVE scores AS (
    SELECT DISTINCT 0 AS step, kind, code, 0::BIGINT AS n_links, 1::DOUBLE AS score
    FROM accumulation_ends
    WHERE kind = 'fund'
    UNION ALL
    SELECT step + 1, other_kind, other_code, count(*), sum(score) / sum(sum(score)) OVER ()
    FROM scores JOIN accumulation_ends USING (kind, code)
    WHERE step < 20
    GROUP BY step, other_kind, other_code
)
SELECT kind, code, n_links, score FROM scores WHERE step >= 19
