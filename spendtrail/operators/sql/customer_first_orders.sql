SELECT DISTINCT email, first_day AS first_order_date, strftime(first_day, '%Y-%m') AS cohort,
    first_day + 60 AS cutoff_date, first_day + 60 <= DATE '2024-07-01' AS mature
FROM ($customer_sales)
