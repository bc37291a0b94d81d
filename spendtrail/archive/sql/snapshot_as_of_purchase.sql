WITH days AS (SELECT email, day, sum(revenue) AS revenue FROM ($customer_sales) WHERE day IS NOT NULL GROUP BY ALL)
SELECT days.email, day AS order_day, revenue::DOUBLE AS revenue, partition_date,
    lifetime_spend AS outlet_spend, lifetime_order_cnt AS outlet_orders
FROM days ASOF LEFT JOIN ($latest_rows) AS rows ON days.email = rows.email AND day > partition_date
