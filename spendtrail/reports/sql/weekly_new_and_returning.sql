WITH sales AS (
    SELECT *, nullif(email, '') AS customer, if(email <> '', day - min(day) OVER (PARTITION BY email), NULL) AS age
    FROM ($typed_sales)
    WHERE day IS NOT NULL
)
SELECT strftime(day, '%Y-%W') AS week, sum(revenue)::DOUBLE AS revenue, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer) AS customers, count(DISTINCT customer) FILTER (age = 0) AS new_customers,
    coalesce(sum(revenue) FILTER (age = 0), 0)::DOUBLE AS first_day_revenue,
    coalesce(sum(revenue) FILTER (age > 0), 0)::DOUBLE AS returning_revenue,
    coalesce(sum(revenue) FILTER (customer IS NULL), 0)::DOUBLE AS anonymous_revenue
FROM sales
GROUP BY week
