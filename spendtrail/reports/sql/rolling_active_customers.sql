WITH days AS (SELECT DISTINCT email, day FROM ($customer_sales) WHERE day IS NOT NULL)
SELECT order_day,
    count(DISTINCT email) FILTER (order_day - day < 1) AS active_1,
    count(DISTINCT email) FILTER (order_day - day < 30) AS active_30,
    count(DISTINCT email) FILTER (order_day - day < 90) AS active_90,
    count(DISTINCT email) AS active_365
FROM (SELECT DISTINCT day AS order_day FROM days) JOIN days ON day BETWEEN order_day - 364 AND order_day
GROUP BY order_day
