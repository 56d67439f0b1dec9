-- uses: dim_product
WITH RECURSIVE links AS (
    SELECT DISTINCT a.stock_code, b.stock_code AS other
    FROM dim_product a JOIN dim_product b ON upper(a.description) = upper(b.description)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.stock_code, l.other FROM reachable r JOIN links l ON l.stock_code = r.other
)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size
FROM reachable
GROUP BY stock_code
