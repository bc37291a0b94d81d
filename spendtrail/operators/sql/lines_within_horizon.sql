SELECT line_id, order_id, email, first_day AS first_order_date, age, revenue::DOUBLE AS revenue
FROM ($customer_sales)
WHERE age <= 60 AND first_day + 60 <= DATE '2024-07-01'
