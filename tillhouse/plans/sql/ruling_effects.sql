-- The versions, lines and revenue of each product with an applied ruling, before and after.
-- uses: clean_orders, confirmed_products, dim_product, product_state_conflicts, ruled_clean_products
WITH settled AS (
    SELECT stock_code, description, unit_price, ingestion_date.day AS ingestion_date
    FROM ruled_clean_products AS r
    WHERE unit_price IS NOT NULL AND EXISTS (
        FROM product_state_conflicts AS c
        WHERE c.stock_code = r.stock_code AND c.ingestion_date = r.ingestion_date.day
    )
    QUALIFY row_number() OVER (
        PARTITION BY stock_code, r.ingestion_date.day ORDER BY r.ingestion_date.ruling_id DESC
    ) = 1
),
starts AS (
    FROM (FROM confirmed_products UNION ALL BY NAME FROM settled)
    WINDOW w AS (PARTITION BY stock_code ORDER BY ingestion_date)
    QUALIFY description IS DISTINCT FROM lag(description) OVER w
        OR unit_price IS DISTINCT FROM lag(unit_price) OVER w
),
old AS (
    SELECT stock_code, count(*) AS versions, max(unit_price) FILTER (is_current) AS price
    FROM dim_product GROUP BY ALL
),
new AS (
    SELECT stock_code, count(*) AS versions, arg_max_null(unit_price, ingestion_date) AS price
    FROM starts GROUP BY ALL
),
sold AS (SELECT stock_code, count(*) AS lines, sum(quantity) AS units FROM clean_orders GROUP BY ALL)
SELECT
    stock_code,
    settled_snapshots,
    coalesce(old.versions, 0) AS old_versions,
    new.versions AS new_versions,
    CASE WHEN old.versions > 0 THEN coalesce(lines, 0) ELSE 0 END AS old_lines,
    coalesce(lines, 0) AS new_lines,
    round(coalesce(units * old.price, 0), 6) AS old_revenue,
    round(coalesce(units * new.price, 0), 6) AS new_revenue
FROM (SELECT stock_code, count(*) AS settled_snapshots FROM settled GROUP BY ALL)
JOIN new USING (stock_code) LEFT JOIN old USING (stock_code) LEFT JOIN sold USING (stock_code)
