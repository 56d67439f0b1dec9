-- uses: priced_lines
WITH sized AS (
    SELECT *, abs(quantity::BIGINT) AS units FROM priced_lines WHERE quantity <> 0
)
SELECT invoice_no, stock_code, quantity, invoice_date, customer_id, revenue,
    quantile_disc(units, 0.5) OVER (PARTITION BY stock_code) AS usual_units
FROM sized
QUALIFY units > 100 * usual_units
