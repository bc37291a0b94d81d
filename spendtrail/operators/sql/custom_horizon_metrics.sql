SELECT email, horizon_days, first_day AS first_order_date, sum(revenue)::DOUBLE AS spend,
    count(DISTINCT order_id)::INT AS order_count, spend / nullif(order_count, 0) AS aov
FROM (SELECT *, unnest([0, 7, 14, 45, 270, 730]) AS horizon_days FROM ($customer_sales))
WHERE age <= horizon_days AND first_day + horizon_days <= DATE '2024-07-01'
GROUP BY email, horizon_days, first_day
