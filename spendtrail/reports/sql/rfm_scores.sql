WITH customers AS (
    SELECT email, (DATE '2024-07-01' - max(day))::INT AS recency_days, count(DISTINCT order_id)::INT AS order_count,
        sum(revenue) AS exact_spend, count(*) OVER () AS n
    FROM ($customer_sales)
    WHERE day < DATE '2024-07-01'
    GROUP BY email
)
SELECT email, recency_days, order_count, exact_spend::DOUBLE AS spend,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY exact_spend) - 1) // n)::INT AS m_score
FROM customers
