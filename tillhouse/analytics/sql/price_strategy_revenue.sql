-- uses: clean_orders, clean_products, dim_product
WITH prices AS (
    SELECT
        stock_code,
        ingestion_date AS price_date,
        min(unit_price) AS lowest,
        avg(unit_price) AS mean,
        max(unit_price) AS highest
    FROM clean_products ANTI JOIN dim_product USING (stock_code)
    GROUP BY stock_code, ingestion_date
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY stock_code)
), sold AS (
    SELECT stock_code, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS net_quantity
    FROM clean_orders
    GROUP BY stock_code
)
SELECT
    sold.*,
    price_date,
    net_quantity * lowest AS revenue_at_min,
    net_quantity * mean AS revenue_at_avg,
    net_quantity * highest AS revenue_at_max
FROM sold JOIN prices USING (stock_code)
