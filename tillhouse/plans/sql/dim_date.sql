-- uses: typed_orders
SELECT
    (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_key,
    d AS date,
    day(d)::INTEGER AS day,
    month(d)::INTEGER AS month,
    monthname(d) AS month_name,
    quarter(d)::INTEGER AS quarter,
    year(d)::INTEGER AS year,
    dayname(d) AS day_of_week
FROM (SELECT DISTINCT invoice_date::DATE AS d FROM typed_orders WHERE invoice_date IS NOT NULL)
