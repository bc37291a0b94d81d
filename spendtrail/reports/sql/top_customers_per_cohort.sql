WITH customers AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort, email, sum(revenue) AS spend, count(DISTINCT order_id) AS orders
    FROM ($customer_sales)
    WHERE first_day IS NOT NULL
    GROUP BY ALL
)
SELECT cohort, (row_number() OVER (PARTITION BY cohort ORDER BY spend DESC, email))::INT AS place, email,
    spend::DOUBLE AS lifetime_spend, orders::INT AS lifetime_order_cnt,
    spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY cohort), 0)::DOUBLE AS cohort_share
FROM customers
QUALIFY place <= 10
