SELECT order_id, count(DISTINCT nullif(email, '')) AS customers, count(DISTINCT day) AS day_count,
    min(day) AS first_date, max(day) AS last_date, count(*) AS row_count, sum(revenue)::DOUBLE AS revenue,
    coalesce(bool_or(units < 0), false) AS has_return
FROM ($typed_sales)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING customers > 1 OR day_count > 1
