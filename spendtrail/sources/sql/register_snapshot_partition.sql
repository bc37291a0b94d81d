SELECT DATE '2024-06-30' AS partition_date, count(DISTINCT email) AS customers
FROM order_lines
WHERE email <> ''
GROUP BY partition_date
