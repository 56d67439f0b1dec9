-- uses: dim_product, new_dim_product
SELECT *, 'insert' AS change_type
FROM new_dim_product ANTI JOIN dim_product USING (stock_code, valid_from)
UNION ALL
SELECT *, 'delete' FROM dim_product ANTI JOIN new_dim_product USING (stock_code, valid_from)
UNION ALL
SELECT *, 'update'
FROM (FROM new_dim_product EXCEPT FROM dim_product)
SEMI JOIN dim_product USING (stock_code, valid_from)
