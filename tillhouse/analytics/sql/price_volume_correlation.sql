-- uses: priced_lines
WITH points AS (
    SELECT unit_price AS x, sum(quantity)::BIGINT AS y
    FROM priced_lines
    WHERE revenue IS NOT NULL
    GROUP BY stock_code, unit_price
), ranked AS (
    SELECT
        *,
        rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
    FROM points
)
SELECT
    count(*) AS product_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM ranked
