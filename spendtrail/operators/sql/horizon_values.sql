-- One row per customer with a dated line and standard horizon.
SELECT email, first_day, horizon_days, first_day + horizon_days <= DATE '2024-07-01' AS mature,
    sum(revenue) AS spend, count(DISTINCT order_id) AS orders
FROM (SELECT *, unnest([30, 60, 90, 120, 150, 180, 365]) AS horizon_days FROM ($customer_sales))
WHERE age <= horizon_days
GROUP BY email, first_day, horizon_days
