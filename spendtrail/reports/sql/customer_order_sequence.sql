WITH orders AS (
    SELECT email, order_id, min(day) AS order_day, count(*) AS line_count, sum(revenue) AS spend
    FROM ($customer_sales)
    WHERE order_id IS NOT NULL
    GROUP BY email, order_id
)
SELECT email, order_id, order_day, line_count, spend::DOUBLE AS order_value, row_number() OVER own AS order_no,
    (order_day - lag(order_day) OVER own)::INT AS days_since_previous, (sum(spend) OVER own)::DOUBLE AS running_spend
FROM orders
WINDOW own AS (PARTITION BY email ORDER BY order_day NULLS LAST, order_id)
