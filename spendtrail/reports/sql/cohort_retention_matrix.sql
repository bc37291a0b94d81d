WITH sales AS (
    SELECT *, date_trunc('month', first_day) AS first_month, date_diff('month', first_day, day) AS month_offset
    FROM ($customer_sales)
    WHERE day < DATE '2024-07-01'
),
grid AS (
    SELECT *, unnest(generate_series(0, date_diff('month', first_month, DATE '2024-06-01'))) AS month_offset
    FROM (SELECT first_month, count(DISTINCT email) AS cohort_size FROM sales GROUP BY first_month)
),
cells AS (
    SELECT first_month, month_offset, cohort_size, count(DISTINCT email) AS active, coalesce(sum(revenue), 0) AS spend
    FROM grid LEFT JOIN sales USING (first_month, month_offset)
    GROUP BY ALL
)
SELECT strftime(first_month, '%Y-%m') AS cohort, month_offset::INT AS month_offset, cohort_size,
    active AS active_customers, active / cohort_size AS retention, spend::DOUBLE AS revenue,
    (sum(spend) OVER (PARTITION BY first_month ORDER BY month_offset))::DOUBLE / cohort_size AS cumulative_per_customer
FROM cells
