WITH sales AS (
    SELECT coalesce(category, 'unknown') AS category, day AS order_day, revenue
    FROM ($typed_sales) LEFT JOIN sku_catalog USING (sku)
),
grid AS (
    SELECT category, DATE '2024-06-02' + unnest(generate_series(1, 28))::INT AS order_day
    FROM (SELECT DISTINCT category FROM sales WHERE order_day <= DATE '2024-06-02')
)
SELECT category, order_day, coalesce(sum(revenue), 0)::DOUBLE AS actual_revenue
FROM grid LEFT JOIN sales USING (category, order_day)
GROUP BY category, order_day
