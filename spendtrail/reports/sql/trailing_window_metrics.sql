WITH orders AS (SELECT email, order_id, day, sum(revenue) AS spend FROM ($customer_sales) GROUP BY ALL)
SELECT days.email, order_day,
    (sum(spend) FILTER (order_day - day < 30))::DOUBLE AS spend_last_30,
    count(DISTINCT order_id) FILTER (order_day - day < 30) AS orders_last_30,
    (sum(spend) FILTER (order_day - day < 90))::DOUBLE AS spend_last_90,
    count(DISTINCT order_id) FILTER (order_day - day < 90) AS orders_last_90,
    (sum(spend) FILTER (order_day - day < 365))::DOUBLE AS spend_last_365,
    count(DISTINCT order_id) FILTER (order_day - day < 365) AS orders_last_365
FROM (SELECT DISTINCT email, day AS order_day FROM orders) AS days
JOIN orders ON orders.email = days.email AND day BETWEEN order_day - 364 AND order_day
GROUP BY days.email, order_day
