WITH sales AS ($typed_sales),
firsts AS (SELECT email, min(day) AS first_order_date FROM sales GROUP BY email)
SELECT line_id, order_id, email, day AS order_date, quantity, price, sku, sku_name, loaded_at,
    strftime(day, '%Y-%W') AS week, (units * unit_price)::DOUBLE AS product_rev, first_order_date,
    (day - first_order_date)::INT AS age, first_order_date + 60 AS cutoff_60_days,
    strftime(first_order_date, '%Y-%m') AS first_order_month
FROM sales LEFT JOIN firsts USING (email)
